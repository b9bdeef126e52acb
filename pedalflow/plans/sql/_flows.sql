-- needs: _enriched
flow_s AS (
  SELECT CASE WHEN regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$') THEN CAST(substr(wave, 1, 4) AS BIGINT) END AS year,
         wave, site_id, road_type, functional_area, borough, longitude, latitude, direction,
         avg(daily_total) AS avg_weekday_daily_flow
  FROM (
    SELECT site_id, wave, "round", direction, road_type, functional_area, borough, longitude, latitude,
           sum("count") AS daily_total
    FROM enriched_s
    WHERE "day" = 'Weekday' AND time_s >= 21600 AND time_s < 79200
    GROUP BY site_id, wave, "round", direction, road_type, functional_area, borough, longitude, latitude
  ) t
  GROUP BY site_id, wave, direction, road_type, functional_area, borough, longitude, latitude
),
flow_c AS (
  SELECT CASE WHEN regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$') THEN CAST(substr(wave, 1, 4) AS BIGINT) END AS year,
         wave, site_id, road_type, functional_area, borough, longitude, latitude, direction,
         avg(daily_total) AS avg_weekday_daily_flow
  FROM (
    SELECT site_id, wave, "round", direction, road_type, functional_area, borough, longitude, latitude,
           sum("count") AS daily_total
    FROM enriched_c
    WHERE "day" = 'Weekday' AND time_s >= 21600 AND time_s < 79200
    GROUP BY site_id, wave, "round", direction, road_type, functional_area, borough, longitude, latitude
  ) t
  GROUP BY site_id, wave, direction, road_type, functional_area, borough, longitude, latitude
)
