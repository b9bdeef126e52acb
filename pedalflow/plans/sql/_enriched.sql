-- needs: _staging, _register
enriched_s AS (
  SELECT f.*, d.location_description, d.borough, d.functional_area, d.road_type, d.easting_uk_grid,
         d.northing_uk_grid, d.latitude, d.longitude
  FROM fact_s f LEFT JOIN dim_loc d ON f.site_id = d.site_id
),
enriched_c AS (
  SELECT f.*, d.location_description, d.borough, d.functional_area, d.road_type, d.easting_uk_grid,
         d.northing_uk_grid, d.latitude, d.longitude
  FROM fact_c f LEFT JOIN dim_loc d ON f.site_id = d.site_id
)
