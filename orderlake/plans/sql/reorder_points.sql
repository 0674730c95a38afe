-- Demand per product over the year and in its two-week periods: the largest, and the smallest that 335 of 352 don't exceed.
WITH d AS (
  SELECT ProductID, CAST(OrderDate AS DATE) AS day, sum(Quantity) AS q
  FROM order_details d JOIN sales_orders o ON o.OrderID = d.OrderID
  WHERE ProductID IS NOT NULL AND Quantity > 0 AND CAST(OrderDate AS DATE) BETWEEN DATE '2025-06-30' AND DATE '2026-06-29' GROUP BY 1, 2
), y AS (SELECT ProductID, sum(q) AS year_demand FROM d GROUP BY 1),
p AS (
  SELECT y.ProductID, i, coalesce(sum(q), 0) AS demand
  FROM y CROSS JOIN range(352) AS r (i) LEFT JOIN d ON d.ProductID = y.ProductID AND day - DATE '2025-06-30' BETWEEN i AND i + 13 GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY demand) AS rn FROM p)
SELECT ProductID, CAST(any_value(year_demand) AS DECIMAL(38,6)) AS year_demand, CAST(max(demand) AS DECIMAL(38,6)) AS peak_demand,
       CAST(max(demand) FILTER (rn = 335) AS DECIMAL(38,6)) AS reorder_point
FROM r JOIN y USING (ProductID) GROUP BY ProductID
