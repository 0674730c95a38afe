-- Suspicious delivery dates, one row per order and rule, run time 2026-06-30 12:00.
SELECT OrderID, 'delivered_before_order' AS issue FROM sales_orders WHERE ActualDeliveryDate < OrderDate
UNION ALL SELECT OrderID, 'promised_before_order' FROM sales_orders WHERE PromisedDeliveryDate < OrderDate
UNION ALL SELECT OrderID, 'delivered_in_future' FROM sales_orders WHERE ActualDeliveryDate > TIMESTAMP '2026-06-30 12:00:00'
UNION ALL SELECT OrderID, 'ordered_in_future' FROM sales_orders WHERE OrderDate > TIMESTAMP '2026-06-30 12:00:00'
UNION ALL SELECT OrderID, 'delivered_without_promise' FROM sales_orders WHERE ActualDeliveryDate IS NOT NULL AND PromisedDeliveryDate IS NULL
