-- needs: _enriched
SELECT programme, functional_area,
       CASE WHEN regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$') THEN CAST(substr(wave, 1, 4) AS BIGINT) END AS year,
       CAST(sum("count") AS BIGINT) AS volume,
       CASE WHEN sum("count") <> 0
            THEN CAST(coalesce(sum(CASE WHEN floor(time_s / 3600) IN (7, 8, 9) THEN "count" END), 0) AS DOUBLE) / sum("count") END
         AS am_peak_share,
       CASE WHEN sum("count") <> 0
            THEN CAST(coalesce(sum(CASE WHEN floor(time_s / 3600) IN (16, 17, 18) THEN "count" END), 0) AS DOUBLE) / sum("count") END
         AS pm_peak_share,
       count(*) AS rows
FROM (SELECT 'strategic' AS programme, * FROM enriched_s UNION ALL SELECT 'cycleway' AS programme, * FROM enriched_c) e
WHERE "day" = 'Weekday' AND time_s IS NOT NULL
GROUP BY programme, functional_area, year
