-- needs: _lake
SELECT site_id, count(CASE WHEN programme = 'strategic' THEN 1 END) AS strategic_rows,
       count(CASE WHEN programme = 'cycleway' THEN 1 END) AS cycleway_rows
FROM lake WHERE site_id IS NOT NULL
GROUP BY site_id
HAVING count(CASE WHEN programme = 'strategic' THEN 1 END) > 0 AND count(CASE WHEN programme = 'cycleway' THEN 1 END) > 0
