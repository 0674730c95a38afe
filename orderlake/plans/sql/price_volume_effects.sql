-- Change in revenue per product between two half years, split into quantity and price.
WITH l AS (
  SELECT ProductID, Quantity, LineTotal, OrderDate >= TIMESTAMP '2026-01-01' AS is_now FROM order_details d JOIN sales_orders o ON o.OrderID = d.OrderID
  WHERE ProductID IS NOT NULL AND LineTotal IS NOT NULL AND year(OrderDate) IN (2025, 2026) AND month(OrderDate) <= 6
), s AS (
  SELECT ProductID, coalesce(sum(Quantity) FILTER (NOT is_now), 0) AS q0, coalesce(sum(Quantity) FILTER (is_now), 0) AS q1,
         coalesce(sum(LineTotal) FILTER (NOT is_now), 0) AS r0, coalesce(sum(LineTotal) FILTER (is_now), 0) AS r1 FROM l GROUP BY 1
), n AS (
  SELECT *, CAST((q1 - q0) * 1000000 AS HUGEINT) * CAST(r0 * 1000000 AS HUGEINT) AS num, CAST(q0 * 1000000 AS HUGEINT) * 10000 AS den FROM s
), v AS (
  SELECT *, CASE WHEN q0 > 0 AND q1 > 0
                 THEN CAST(sign(num) * ((2 * abs(num) + den) // (2 * den)) AS DECIMAL(30,0)) * CAST(0.01 AS DECIMAL(3,2)) ELSE r1 - r0 END AS volume FROM n
)
SELECT ProductID, q0 AS prior_quantity, q1 AS quantity, r0 AS prior_revenue, r1 AS revenue, volume AS volume_effect,
       r1 - r0 - volume AS price_effect FROM v
