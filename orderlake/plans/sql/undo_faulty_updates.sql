-- The order table with, in each column, the value of the last change that set it outside the faulty job's hours.
WITH p AS (
  SELECT *, lag(op) OVER w AS pop, lag(CustomerID) OVER w AS p_CustomerID,
         lag(SalesRepID) OVER w AS p_SalesRepID,
         lag(OrderDate) OVER w AS p_OrderDate,
         lag(PromisedDeliveryDate) OVER w AS p_PromisedDeliveryDate,
         lag(ActualDeliveryDate) OVER w AS p_ActualDeliveryDate,
         lag(OrderStatus) OVER w AS p_OrderStatus,
         lag(TotalAmount) OVER w AS p_TotalAmount
  FROM (SELECT DISTINCT * FROM order_changes) WINDOW w AS (PARTITION BY OrderID ORDER BY ts, seq)
), f AS (
  SELECT *, op = 'U' AND coalesce(pop <> 'D', false) AS continues, continues AND hour(ts) BETWEEN 2 AND 3 AS faulty FROM p
), g AS (
  SELECT OrderID, last(op ORDER BY ts, seq) AS l_op,
         last(CustomerID ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR CustomerID IS DISTINCT FROM p_CustomerID)) AS CustomerID,
         last(SalesRepID ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR SalesRepID IS DISTINCT FROM p_SalesRepID)) AS SalesRepID,
         last(OrderDate ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR OrderDate IS DISTINCT FROM p_OrderDate)) AS OrderDate,
         last(PromisedDeliveryDate ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR PromisedDeliveryDate IS DISTINCT FROM p_PromisedDeliveryDate)) AS PromisedDeliveryDate,
         last(ActualDeliveryDate ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR ActualDeliveryDate IS DISTINCT FROM p_ActualDeliveryDate)) AS ActualDeliveryDate,
         last(OrderStatus ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR OrderStatus IS DISTINCT FROM p_OrderStatus)) AS OrderStatus,
         last(TotalAmount ORDER BY ts, seq) FILTER (NOT faulty AND (NOT continues OR TotalAmount IS DISTINCT FROM p_TotalAmount)) AS TotalAmount,
         last(CustomerID ORDER BY ts, seq) AS l_CustomerID,
         last(SalesRepID ORDER BY ts, seq) AS l_SalesRepID,
         last(OrderDate ORDER BY ts, seq) AS l_OrderDate,
         last(PromisedDeliveryDate ORDER BY ts, seq) AS l_PromisedDeliveryDate,
         last(ActualDeliveryDate ORDER BY ts, seq) AS l_ActualDeliveryDate,
         last(OrderStatus ORDER BY ts, seq) AS l_OrderStatus,
         last(TotalAmount ORDER BY ts, seq) AS l_TotalAmount
  FROM f GROUP BY OrderID
)
SELECT OrderID, CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount,
       CAST(CustomerID IS DISTINCT FROM l_CustomerID AS INTEGER)
       + CAST(SalesRepID IS DISTINCT FROM l_SalesRepID AS INTEGER)
       + CAST(OrderDate IS DISTINCT FROM l_OrderDate AS INTEGER)
       + CAST(PromisedDeliveryDate IS DISTINCT FROM l_PromisedDeliveryDate AS INTEGER)
       + CAST(ActualDeliveryDate IS DISTINCT FROM l_ActualDeliveryDate AS INTEGER)
       + CAST(OrderStatus IS DISTINCT FROM l_OrderStatus AS INTEGER)
       + CAST(TotalAmount IS DISTINCT FROM l_TotalAmount AS INTEGER) AS restored
FROM g WHERE l_op <> 'D'
