-- needs: _lake
SELECT programme, wave,
       CASE WHEN regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$') THEN CAST(substr(wave, 1, 4) AS BIGINT) END AS year,
       nullif(regexp_extract(lower(wave), 'spring|summer|autumn|winter'), '') AS season,
       count(*) AS rows, count(DISTINCT source_file) AS files, count(DISTINCT site_id) AS sites,
       min("date") AS first_date, max("date") AS last_date
FROM lake GROUP BY programme, wave
