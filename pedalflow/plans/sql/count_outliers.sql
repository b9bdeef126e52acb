-- needs: _lake
SELECT r.programme, r.source_file, r.site_id, r.wave, r."date", r.time_s, r.direction, r."mode", r."count",
       b.baseline
FROM (SELECT * FROM lake WHERE "count" IS NOT NULL) r
JOIN (SELECT programme, site_id, "mode", direction, avg("count") AS baseline FROM lake
      WHERE "count" IS NOT NULL GROUP BY ALL) b
  ON r.programme IS NOT DISTINCT FROM b.programme AND r.site_id IS NOT DISTINCT FROM b.site_id
 AND r."mode" IS NOT DISTINCT FROM b."mode" AND r.direction IS NOT DISTINCT FROM b.direction
WHERE r."count" >= 500 AND r."count" > 20 * b.baseline
