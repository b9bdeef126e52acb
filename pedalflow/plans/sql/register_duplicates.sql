-- needs: _register
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY line_no) AS rn FROM reg_data) r WHERE rn = 1
)
SELECT d.site_id, d.line_no, k.line_no AS kept_line_no,
       (d.site_id IS NOT DISTINCT FROM k.site_id AND d.location_description IS NOT DISTINCT FROM k.location_description
        AND d.borough IS NOT DISTINCT FROM k.borough AND d.functional_area IS NOT DISTINCT FROM k.functional_area
        AND d.road_type IS NOT DISTINCT FROM k.road_type AND d.strategic_panel IS NOT DISTINCT FROM k.strategic_panel
        AND d.legacy_site_id IS NOT DISTINCT FROM k.legacy_site_id AND d.easting IS NOT DISTINCT FROM k.easting
        AND d.northing IS NOT DISTINCT FROM k.northing AND d.latitude IS NOT DISTINCT FROM k.latitude
        AND d.longitude IS NOT DISTINCT FROM k.longitude) AS same_attributes
FROM reg_data d JOIN kept k ON d.site_id IS NOT DISTINCT FROM k.site_id
WHERE d.line_no > k.line_no
