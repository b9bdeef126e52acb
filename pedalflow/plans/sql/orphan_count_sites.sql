-- needs: _lake, _register
SELECT programme, site_id, count(*) AS rows, count(DISTINCT wave) AS waves
FROM lake
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM locations)
GROUP BY programme, site_id
