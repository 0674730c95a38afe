-- Monthly revenue against the same month a year earlier.
WITH m AS (
  SELECT CAST(date_trunc('month', OrderDate) AS DATE) AS month, CAST(sum(TotalAmount) AS DECIMAL(38,6)) AS revenue
  FROM sales_orders GROUP BY 1
)
SELECT m.month, m.revenue, p.revenue AS prior_revenue,
       CAST(CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE sign(CAST((m.revenue - p.revenue) * 1000000 AS HUGEINT)) * sign(CAST(p.revenue * 1000000 AS HUGEINT))
                 * ((abs(CAST((m.revenue - p.revenue) * 1000000 AS HUGEINT)) * 10000 * 2 + abs(CAST(p.revenue * 1000000 AS HUGEINT)))
                    // (2 * abs(CAST(p.revenue * 1000000 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS growth_pct
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 YEAR AS DATE)
