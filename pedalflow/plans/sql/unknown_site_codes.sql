-- needs: _register
SELECT d.site_id, l.functional_area_prefix, l.road_type_prefix, d.functional_area, d.road_type
FROM dim_loc d JOIN locations l ON d.site_id = l.site_id
WHERE d.functional_area = 'Unknown' OR d.road_type = 'Unknown'
