-- Overdue, undelivered, not cancelled orders at 2026-06-30 12:00.
SELECT o.OrderID, o.CustomerID, c.CustomerName, o.SalesRepID, o.PromisedDeliveryDate,
       CAST(date_diff('day', CAST(o.PromisedDeliveryDate AS DATE), DATE '2026-06-30') AS INTEGER) AS days_overdue,
       o.TotalAmount
FROM sales_orders o LEFT JOIN customers c ON o.CustomerID = c.CustomerID
WHERE o.ActualDeliveryDate IS NULL AND o.PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00'
  AND coalesce(lower(trim(o.OrderStatus, E' \t\n\r')) <> 'cancelled', true)
