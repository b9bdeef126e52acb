-- needs: _enriched
SELECT programme, functional_area, lower(regexp_replace(weather, '^\s+|\s+$', '', 'g')) AS weather_class,
       avg("count") AS mean_count, count(*) AS rows
FROM (SELECT 'strategic' AS programme, * FROM enriched_s UNION ALL SELECT 'cycleway' AS programme, * FROM enriched_c) e
WHERE "day" = 'Weekday' AND time_s >= 21600 AND time_s < 79200
GROUP BY programme, functional_area, weather_class
