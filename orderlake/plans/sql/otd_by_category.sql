-- On-time delivery per cleaned product category, 2026-01-01..2026-06-30, run time 2026-06-30 12:00.
WITH c AS (
  SELECT DISTINCT d.OrderID, lower(trim(p.Category, E' \t\n\r\f\x0B')) AS category
  FROM order_details d JOIN products p ON d.ProductID = p.ProductID
), o AS (
  SELECT OrderID,
         CASE WHEN ActualDeliveryDate IS NULL AND PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00' THEN 'Late'
              WHEN ActualDeliveryDate IS NULL THEN 'Pending'
              WHEN ActualDeliveryDate <= PromisedDeliveryDate THEN 'On-Time'
              ELSE 'Late' END AS s
  FROM sales_orders WHERE OrderDate BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
), a AS (
  SELECT c.category, count(*) AS total, sum(CASE WHEN s = 'On-Time' THEN 1 ELSE 0 END) AS on_time,
         sum(CASE WHEN s = 'Late' THEN 1 ELSE 0 END) AS late, sum(CASE WHEN s = 'Pending' THEN 1 ELSE 0 END) AS pending
  FROM o JOIN c ON o.OrderID = c.OrderID GROUP BY c.category
)
SELECT category, CAST(total AS BIGINT) AS total, CAST(on_time AS BIGINT) AS on_time, CAST(late AS BIGINT) AS late,
       CAST(pending AS BIGINT) AS pending,
       CAST(CAST((CAST(on_time AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS otd_rate
FROM a
