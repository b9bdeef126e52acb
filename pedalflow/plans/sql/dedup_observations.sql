-- needs: _lake
SELECT programme, wave, site_id, "date", weather, time_s, "day", "round", direction, path, "mode", "count",
       count(*) AS copies
FROM lake GROUP BY ALL
