-- needs: _lake
SELECT programme, wave, "mode", total,
       CASE WHEN sum(total) OVER (PARTITION BY programme, wave) <> 0
            THEN total / sum(total) OVER (PARTITION BY programme, wave) END AS share
FROM (SELECT programme, wave, "mode", CAST(sum("count") AS BIGINT) AS total FROM lake
      WHERE "count" IS NOT NULL GROUP BY programme, wave, "mode") t
