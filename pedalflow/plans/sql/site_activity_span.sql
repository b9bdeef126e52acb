-- needs: _flows
SELECT site_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT wave) AS waves,
       count(DISTINCT programme) AS programmes
FROM (SELECT 'strategic' AS programme, * FROM flow_s UNION ALL SELECT 'cycleway' AS programme, * FROM flow_c) f
WHERE site_id IS NOT NULL GROUP BY site_id
