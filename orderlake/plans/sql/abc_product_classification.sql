-- ABC class by cumulative share of line revenue.
WITH r AS (
  SELECT ProductID, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
  FROM order_details WHERE ProductID IS NOT NULL GROUP BY 1 HAVING sum(LineTotal) IS NOT NULL
), c AS (
  SELECT ProductID, revenue, row_number() OVER (ORDER BY revenue DESC, ProductID) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, ProductID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM r
)
SELECT ProductID, revenue, CAST(rank AS INTEGER) AS rank,
       CASE WHEN cum * 100 <= total * 80 THEN 'A' WHEN cum * 100 <= total * 95 THEN 'B' ELSE 'C' END AS class
FROM c
