all_counts AS (
  SELECT 'strategic' AS programme, source_file, published_at, wave, site_id, "date", weather, time_s,
         "day", "round", direction, path, "mode", "count"
  FROM strategic_counts
  UNION ALL
  SELECT 'cycleway' AS programme, source_file, published_at, wave, site_id, "date", weather, time_s,
         "day", "round", direction, path, "mode", "count"
  FROM cycleway_counts
),
lake AS (
  SELECT c.*
  FROM all_counts c
  JOIN (SELECT source_file, max(published_at) AS latest FROM all_counts GROUP BY source_file) v
    ON c.source_file = v.source_file AND c.published_at = v.latest
)
