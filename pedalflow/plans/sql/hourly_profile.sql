-- needs: _enriched
SELECT programme, functional_area, CAST(floor(time_s / 3600) AS INTEGER) AS hour,
       4 * avg("count") AS hourly_flow, count(*) AS rows
FROM (SELECT 'strategic' AS programme, * FROM enriched_s UNION ALL SELECT 'cycleway' AS programme, * FROM enriched_c) e
WHERE "day" = 'Weekday' AND time_s IS NOT NULL
GROUP BY programme, functional_area, hour
