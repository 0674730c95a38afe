-- Undelivered, not cancelled orders promised within seven days of 2026-06-30 12:00.
SELECT o.OrderID, o.CustomerID, o.SalesRepID, o.PromisedDeliveryDate,
       CAST(date_diff('day', DATE '2026-06-30', CAST(o.PromisedDeliveryDate AS DATE)) AS INTEGER) AS days_left,
       o.TotalAmount
FROM sales_orders o
WHERE o.ActualDeliveryDate IS NULL
  AND o.PromisedDeliveryDate BETWEEN TIMESTAMP '2026-06-30 12:00:00' AND TIMESTAMP '2026-07-07 12:00:00'
  AND coalesce(lower(trim(o.OrderStatus, E' \t\n\r')) <> 'cancelled', true)
