reg_data AS (
  SELECT * FROM sites
  WHERE NOT (site_id IS NULL AND location_description IS NULL AND borough IS NULL AND functional_area IS NULL
             AND road_type IS NULL AND strategic_panel IS NULL AND legacy_site_id IS NULL AND easting IS NULL
             AND northing IS NULL AND latitude IS NULL AND longitude IS NULL)
),
register AS (
  SELECT site_id, location_description, borough, functional_area, road_type, strategic_panel, legacy_site_id,
         easting, northing, latitude, longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY line_no) AS rn FROM reg_data) r
  WHERE rn = 1
),
locations AS (
  SELECT site_id, location_description, borough,
         split_part(functional_area, ' ', 1) AS functional_area_prefix,
         split_part(road_type, ' ', 1) AS road_type_prefix,
         easting AS easting_uk_grid, northing AS northing_uk_grid, latitude, longitude
  FROM register WHERE site_id IS NOT NULL
),
dim_fa AS (
  SELECT prefix,
         CASE prefix WHEN '01' THEN 'Central' WHEN '02' THEN 'Inner' WHEN '03' THEN 'Outer' ELSE 'Unknown' END
           AS description
  FROM (SELECT DISTINCT functional_area_prefix AS prefix FROM locations WHERE functional_area_prefix IS NOT NULL) p
),
dim_rt AS (
  SELECT prefix,
         CASE prefix WHEN '01' THEN 'A Road' WHEN '02' THEN 'B Road' WHEN '03' THEN 'Minor Road'
                     WHEN '04' THEN 'Local Street' WHEN '05' THEN 'Motor vehicle-free' WHEN '0' THEN 'Unclassified'
                     ELSE 'Unknown' END AS description
  FROM (SELECT DISTINCT road_type_prefix AS prefix FROM locations WHERE road_type_prefix IS NOT NULL) p
),
dim_loc AS (
  SELECT l.site_id, l.location_description, l.borough, fa.description AS functional_area,
         rt.description AS road_type, l.easting_uk_grid, l.northing_uk_grid, l.latitude, l.longitude
  FROM locations l
  LEFT JOIN dim_fa fa ON l.functional_area_prefix = fa.prefix
  LEFT JOIN dim_rt rt ON l.road_type_prefix = rt.prefix
)
