-- needs: _lake
SELECT programme, source_file, wave,
       count(CASE WHEN year("date") <> CAST(substr(wave, 1, 4) AS BIGINT) THEN 1 END) AS mismatched_rows,
       count(*) AS rows
FROM lake
WHERE "date" IS NOT NULL AND regexp_matches(substr(wave, 1, 4), '^[0-9]{4}$')
GROUP BY programme, source_file, wave
HAVING count(CASE WHEN year("date") <> CAST(substr(wave, 1, 4) AS BIGINT) THEN 1 END) > 0
