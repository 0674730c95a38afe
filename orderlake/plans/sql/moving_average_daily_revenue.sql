-- Daily revenue over every calendar day with a trailing seven-day mean, truncated at six decimals.
WITH d AS (
  SELECT CAST(OrderDate AS DATE) AS day, sum(TotalAmount) AS amount FROM sales_orders GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
), f AS (
  SELECT days.day, CAST(coalesce(d.amount, 0) AS DECIMAL(38,6)) AS revenue FROM days LEFT JOIN d ON days.day = d.day
)
SELECT day, revenue,
       CAST(CAST(CAST(sum(revenue) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * 1000000 AS HUGEINT) // 7
            AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS avg_7d
FROM f
