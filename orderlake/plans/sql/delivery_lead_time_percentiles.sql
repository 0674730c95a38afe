-- Nearest-rank median and 90th percentile of order-to-delivery days per rep.
WITH d AS (
  SELECT SalesRepID, date_diff('day', CAST(OrderDate AS DATE), CAST(ActualDeliveryDate AS DATE)) AS lead_days
  FROM sales_orders WHERE ActualDeliveryDate IS NOT NULL AND SalesRepID IS NOT NULL
), r AS (
  SELECT SalesRepID, lead_days, row_number() OVER (PARTITION BY SalesRepID ORDER BY lead_days) AS rn,
         count(*) OVER (PARTITION BY SalesRepID) AS n
  FROM d
)
SELECT SalesRepID, CAST(max(n) AS BIGINT) AS orders,
       CAST(min(CASE WHEN rn >= ceil(n * 0.5) THEN lead_days END) AS INTEGER) AS p50_days,
       CAST(min(CASE WHEN rn >= ceil(n * 0.9) THEN lead_days END) AS INTEGER) AS p90_days
FROM r GROUP BY SalesRepID
