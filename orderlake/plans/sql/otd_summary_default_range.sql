-- On-time delivery summary with the default range: 30 days before 2026-06-30 12:00, as dates.
WITH d AS (
  SELECT CASE WHEN o.ActualDeliveryDate IS NULL AND o.PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00' THEN 'Late'
              WHEN o.ActualDeliveryDate IS NULL THEN 'Pending'
              WHEN o.ActualDeliveryDate <= o.PromisedDeliveryDate THEN 'On-Time'
              ELSE 'Late' END AS s,
         date_diff('day', CAST(o.PromisedDeliveryDate AS DATE),
                   CAST(coalesce(o.ActualDeliveryDate, TIMESTAMP '2026-06-30 12:00:00') AS DATE)) AS v,
         o.TotalAmount AS amount
  FROM sales_orders o JOIN customers c ON o.CustomerID = c.CustomerID
  WHERE o.OrderDate BETWEEN TIMESTAMP '2026-05-31 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
), a AS (
  SELECT count(*) AS total,
         sum(CASE WHEN s = 'On-Time' THEN 1 ELSE 0 END) AS on_time,
         sum(CASE WHEN s = 'Late' THEN 1 ELSE 0 END) AS late,
         sum(CASE WHEN s = 'Pending' THEN 1 ELSE 0 END) AS pending,
         sum(CASE WHEN s = 'Late' THEN v END) AS late_sum,
         count(CASE WHEN s = 'Late' THEN v END) AS late_n,
         sum(amount) AS revenue
  FROM d
)
SELECT CAST(total AS BIGINT) AS TotalOrders, CAST(on_time AS BIGINT) AS OnTimeOrders,
       CAST(late AS BIGINT) AS LateOrders, CAST(pending AS BIGINT) AS PendingOrders,
       CAST(CAST((CAST(on_time AS HUGEINT) * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS OTDRate,
       CAST(CASE WHEN late_n > 0 THEN CAST(late_sum AS HUGEINT) // late_n END AS INTEGER) AS AvgDaysLate,
       CAST(revenue AS DECIMAL(38,6)) AS TotalRevenue
FROM a
