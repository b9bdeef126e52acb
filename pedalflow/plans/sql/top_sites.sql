-- needs: _dominant
SELECT wave, CAST(rk AS INTEGER) AS rank, site_id, flow
FROM (SELECT wave, site_id, flow, row_number() OVER (PARTITION BY wave ORDER BY flow DESC, site_id ASC) AS rk
      FROM (SELECT wave, site_id, sum(avg_weekday_daily_flow) AS flow FROM dominant GROUP BY wave, site_id) s) r
WHERE rk <= 10
