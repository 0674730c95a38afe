-- Overdue backlog per raw rep id at 2026-06-30 12:00.
WITH b AS (
  SELECT SalesRepID, TotalAmount, date_diff('day', CAST(PromisedDeliveryDate AS DATE), DATE '2026-06-30') AS d
  FROM sales_orders
  WHERE ActualDeliveryDate IS NULL AND PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00'
    AND coalesce(lower(trim(OrderStatus, E' \t\n\r\f\x0B')) <> 'cancelled', true)
)
SELECT SalesRepID, count(*) AS orders, CAST(sum(TotalAmount) AS DECIMAL(38,6)) AS amount,
       CAST(max(d) AS INTEGER) AS max_days_overdue, CAST(CAST(sum(d) AS HUGEINT) // count(*) AS INTEGER) AS avg_days_overdue
FROM b GROUP BY SalesRepID
