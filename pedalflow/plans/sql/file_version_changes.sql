-- needs: _lake
WITH versions AS (
  SELECT source_file, published_at, row_number() OVER (PARTITION BY source_file ORDER BY published_at DESC) AS vr
  FROM (SELECT DISTINCT source_file, published_at FROM all_counts) d
),
pairs AS (
  SELECT n.source_file, o.published_at AS old_at, n.published_at AS new_at
  FROM versions n JOIN versions o ON n.source_file = o.source_file AND n.vr = 1 AND o.vr = 2
),
per_row AS (
  SELECT p.source_file, p.old_at, p.new_at, c.wave, c.site_id, c."date", c.weather, c.time_s, c."day", c."round",
         c.direction, c.path, c."mode", c."count",
         count(CASE WHEN c.published_at = p.new_at THEN 1 END) AS c_new,
         count(CASE WHEN c.published_at = p.old_at THEN 1 END) AS c_old
  FROM all_counts c JOIN pairs p ON c.source_file = p.source_file
  WHERE c.published_at IN (p.old_at, p.new_at)
  GROUP BY ALL
)
SELECT source_file, old_at AS old_published_at, new_at AS new_published_at, sum(c_old) AS rows_old,
       sum(c_new) AS rows_new, sum(greatest(c_new - c_old, 0)) AS only_in_new,
       sum(greatest(c_old - c_new, 0)) AS only_in_old
FROM per_row GROUP BY source_file, old_at, new_at
