-- needs: _lake
SELECT m.programme, m.source_file, m.site_id, m.wave, m."date", m."round", m.direction, m."mode", m.time_s,
       a.imputed_count
FROM (SELECT * FROM lake WHERE "count" IS NULL) m
LEFT JOIN (SELECT programme, site_id, wave, direction, "mode", time_s, avg("count") AS imputed_count
           FROM lake WHERE "count" IS NOT NULL GROUP BY ALL) a
  ON m.programme = a.programme AND m.site_id = a.site_id AND m.wave = a.wave AND m.direction = a.direction
 AND m."mode" = a."mode" AND m.time_s = a.time_s
