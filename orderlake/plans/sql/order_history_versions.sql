-- Versions of each order with validity intervals up to the order's next change.
WITH d AS (SELECT DISTINCT * FROM order_changes),
n AS (SELECT *, lead(ts) OVER (PARTITION BY OrderID ORDER BY ts, seq) AS valid_to FROM d)
SELECT OrderID, seq, ts AS valid_from, valid_to, valid_to IS NULL AS is_current,
       CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount
FROM n WHERE op <> 'D'
