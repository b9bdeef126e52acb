-- needs: _lake
SELECT programme, source_file, sum(n) AS rows, sum(n) - count(*) AS extra_copies
FROM (SELECT programme, source_file, wave, site_id, "date", weather, time_s, "day", "round", direction, path,
             "mode", "count", count(*) AS n
      FROM lake GROUP BY ALL) g
GROUP BY programme, source_file
