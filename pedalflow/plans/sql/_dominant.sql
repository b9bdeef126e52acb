-- needs: _flows
combined AS (
  SELECT *, nullif(regexp_extract(lower(wave), 'spring|summer|autumn|winter'), '') AS season
  FROM (SELECT * FROM flow_c UNION ALL SELECT * FROM flow_s) u
  WHERE functional_area IS NOT NULL
),
season_ranked AS (
  SELECT site_id, season,
         row_number() OVER (PARTITION BY site_id ORDER BY n DESC, season ASC NULLS LAST) AS season_rank
  FROM (SELECT site_id, season, count(*) AS n FROM combined GROUP BY site_id, season) s
),
dominant AS (
  SELECT c.year, c.wave, c.site_id, c.road_type, c.functional_area, c.borough, c.longitude, c.latitude,
         c.direction, c.avg_weekday_daily_flow, c.season
  FROM combined c
  JOIN season_ranked r ON c.site_id = r.site_id AND c.season = r.season AND r.season_rank = 1
)
