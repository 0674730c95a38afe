-- Top three known reps by order revenue per month; ties share a rank.
WITH m AS (
  SELECT CAST(date_trunc('month', o.OrderDate) AS DATE) AS month, o.SalesRepID,
         CAST(sum(o.TotalAmount) AS DECIMAL(38,6)) AS revenue
  FROM sales_orders o WHERE o.SalesRepID IN (SELECT SalesRepID FROM sales_reps)
  GROUP BY 1, 2
), r AS (
  SELECT month, SalesRepID, revenue, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank
  FROM m WHERE revenue IS NOT NULL
)
SELECT month, SalesRepID, revenue, rank FROM r WHERE rank <= 3
