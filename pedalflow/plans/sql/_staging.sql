-- needs: _lake
stage_s AS (
  SELECT wave, site_id, "date", weather, time_s, "day", "round", direction, path, "mode", "count"
  FROM lake
  WHERE programme = 'strategic' AND "count" IS NOT NULL AND "mode" IS NOT NULL AND "mode" <> 'Pedestrians'
),
stage_c AS (
  SELECT wave, site_id, "date", weather, time_s, "day", "round", direction, path, "mode", "count"
  FROM lake
  WHERE programme = 'cycleway' AND "count" IS NOT NULL AND "mode" IS NOT NULL
    AND "mode" NOT IN ('All motor vehicles', 'Buses', 'Cars', 'Coaches', 'Heavy goods vehicles (HGVs)',
                       'Light goods vehicles (LGVs)', 'Medium goods vehicles (MGVs)', 'Motorcycles', 'Taxis')
),
fact_s AS (
  SELECT wave, site_id, "date", time_s, weather, "day", "round", direction, path, "mode", "count" FROM stage_s
),
fact_c AS (
  SELECT wave, site_id, "date", time_s, weather, "day", "round", direction, path, "mode", "count" FROM stage_c
)
