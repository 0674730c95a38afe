-- Customers served by two or more reps, with the top rep and its share.
WITH p AS (
  SELECT CustomerID, SalesRepID, count(*) AS n FROM sales_orders
  WHERE CustomerID IS NOT NULL AND SalesRepID IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT CustomerID, count(*) AS reps, sum(n) AS orders, arg_max(SalesRepID, n * 1000000000000 - SalesRepID) AS top_rep, max(n) AS top_n
  FROM p GROUP BY 1
)
SELECT CustomerID, CAST(reps AS BIGINT) AS reps, CAST(orders AS BIGINT) AS orders, top_rep,
       CAST(CAST((CAST(top_n AS HUGEINT) * 20000 + orders) // (2 * orders) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(7,4)) AS top_share
FROM t WHERE reps >= 2
