-- needs: _lengths
SELECT functional_area, network_km,
       CASE WHEN sum(network_km) OVER () <> 0 THEN network_km / sum(network_km) OVER () END AS share
FROM (SELECT functional_area, sum(length) / 1000.0 AS network_km FROM lengths GROUP BY functional_area) t
