-- needs: _staging
SELECT programme, site_id, wave, peak_hour, peak_volume,
       CASE WHEN day_volume <> 0 THEN CAST(peak_volume AS DOUBLE) / day_volume END AS share
FROM (
  SELECT programme, site_id, wave,
         CAST(arg_max(hour, volume * 100 - hour) AS INTEGER) AS peak_hour,
         CAST(max(volume) AS BIGINT) AS peak_volume,
         sum(volume) AS day_volume
  FROM (
    SELECT programme, site_id, wave, CAST(floor(time_s / 3600) AS INTEGER) AS hour, sum("count") AS volume
    FROM (SELECT 'strategic' AS programme, * FROM fact_s UNION ALL SELECT 'cycleway' AS programme, * FROM fact_c) f
    WHERE "day" = 'Weekday' AND time_s IS NOT NULL
    GROUP BY programme, site_id, wave, hour
  ) h
  GROUP BY programme, site_id, wave
) p
