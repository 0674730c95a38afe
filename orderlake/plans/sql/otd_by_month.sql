-- On-time delivery per calendar month of order date, orders up to 2026-06-30 12:00.
WITH d AS (
  SELECT CAST(date_trunc('month', o.OrderDate) AS DATE) AS month,
         CASE WHEN o.ActualDeliveryDate IS NULL AND o.PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00' THEN 'Late'
              WHEN o.ActualDeliveryDate IS NULL THEN 'Pending'
              WHEN o.ActualDeliveryDate <= o.PromisedDeliveryDate THEN 'On-Time'
              ELSE 'Late' END AS s
  FROM sales_orders o WHERE o.OrderDate <= TIMESTAMP '2026-06-30 12:00:00'
), a AS (
  SELECT month, count(*) AS total,
         sum(CASE WHEN s = 'On-Time' THEN 1 ELSE 0 END) AS on_time,
         sum(CASE WHEN s = 'Late' THEN 1 ELSE 0 END) AS late,
         sum(CASE WHEN s = 'Pending' THEN 1 ELSE 0 END) AS pending
  FROM d GROUP BY month
)
SELECT month, CAST(total AS BIGINT) AS total, CAST(on_time AS BIGINT) AS on_time,
       CAST(late AS BIGINT) AS late, CAST(pending AS BIGINT) AS pending,
       CAST(CAST((CAST(on_time AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS otd_rate
FROM a
