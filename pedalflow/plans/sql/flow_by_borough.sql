-- needs: _dominant
SELECT year, functional_area, borough, avg(avg_weekday_daily_flow) AS mean_flow,
       count(DISTINCT site_id) AS sites, count(*) AS flow_rows
FROM dominant GROUP BY year, functional_area, borough
