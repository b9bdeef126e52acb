-- needs: _lake
SELECT programme, site_id, wave, count(*) AS rows, count(*) - count("count") AS missing,
       (count(*) - count("count")) / count(*) AS missing_share
FROM lake GROUP BY programme, site_id, wave
