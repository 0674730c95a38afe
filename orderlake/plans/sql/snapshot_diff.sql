-- Orders inserted, updated or deleted between the states at 2026-01-01 and 2026-04-01.
WITH b AS (SELECT OrderID, CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM order_changes WHERE ts <= TIMESTAMP '2026-01-01 00:00:00'))
WHERE rn = 1 AND op <> 'D'),
c AS (SELECT OrderID, CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount
FROM (SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ts DESC, seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM order_changes WHERE ts <= TIMESTAMP '2026-04-01 00:00:00'))
WHERE rn = 1 AND op <> 'D')
SELECT CASE WHEN b.OrderID IS NULL THEN 'I' WHEN c.OrderID IS NULL THEN 'D' ELSE 'U' END AS change,
       coalesce(c.OrderID, b.OrderID) AS OrderID,
       CASE WHEN c.OrderID IS NULL THEN b.CustomerID ELSE c.CustomerID END AS CustomerID,
       CASE WHEN c.OrderID IS NULL THEN b.SalesRepID ELSE c.SalesRepID END AS SalesRepID,
       CASE WHEN c.OrderID IS NULL THEN b.OrderDate ELSE c.OrderDate END AS OrderDate,
       CASE WHEN c.OrderID IS NULL THEN b.PromisedDeliveryDate ELSE c.PromisedDeliveryDate END AS PromisedDeliveryDate,
       CASE WHEN c.OrderID IS NULL THEN b.ActualDeliveryDate ELSE c.ActualDeliveryDate END AS ActualDeliveryDate,
       CASE WHEN c.OrderID IS NULL THEN b.OrderStatus ELSE c.OrderStatus END AS OrderStatus,
       CASE WHEN c.OrderID IS NULL THEN b.TotalAmount ELSE c.TotalAmount END AS TotalAmount
FROM b FULL OUTER JOIN c ON b.OrderID = c.OrderID
WHERE b.OrderID IS NULL OR c.OrderID IS NULL
   OR b.CustomerID IS DISTINCT FROM c.CustomerID OR b.SalesRepID IS DISTINCT FROM c.SalesRepID
   OR b.OrderDate IS DISTINCT FROM c.OrderDate OR b.PromisedDeliveryDate IS DISTINCT FROM c.PromisedDeliveryDate
   OR b.ActualDeliveryDate IS DISTINCT FROM c.ActualDeliveryDate OR b.OrderStatus IS DISTINCT FROM c.OrderStatus
   OR b.TotalAmount IS DISTINCT FROM c.TotalAmount
