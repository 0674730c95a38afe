-- Current state of every order after all changes.
SELECT OrderID, CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM order_changes WHERE true))
WHERE rn = 1 AND op <> 'D'
