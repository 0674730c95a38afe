-- Orders as folded from changes strictly before 2026-05-31 12:00 (30 days before the run time).
SELECT OrderID, CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM order_changes WHERE ts < TIMESTAMP '2026-05-31 12:00:00'))
WHERE rn = 1 AND op <> 'D'
