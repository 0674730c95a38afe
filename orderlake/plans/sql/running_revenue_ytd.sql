-- Daily and year-to-date revenue per rep.
WITH d AS (
  SELECT SalesRepID, CAST(OrderDate AS DATE) AS day, CAST(coalesce(sum(TotalAmount), 0) AS DECIMAL(38,6)) AS daily_revenue
  FROM sales_orders WHERE SalesRepID IS NOT NULL GROUP BY 1, 2
)
SELECT SalesRepID, day, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY SalesRepID, year(day) ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS ytd_revenue
FROM d
