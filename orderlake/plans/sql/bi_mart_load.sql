-- The fact after a first BI load at 2026-06-30 12:00: lines of orders from 2026-05-31 12:00, numbered in (order, product, amounts) order.
SELECT CAST(row_number() OVER (ORDER BY o.OrderID, d.ProductID ASC NULLS FIRST, d.Quantity ASC NULLS FIRST,
                                d.UnitPrice ASC NULLS FIRST, d.LineTotal ASC NULLS FIRST) AS BIGINT) AS FactID,
       CAST(year(o.OrderDate) * 10000 + month(o.OrderDate) * 100 + day(o.OrderDate) AS INTEGER) AS OrderDateKey,
       o.CustomerID AS CustomerKey, d.ProductID AS ProductKey, o.SalesRepID AS SalesRepKey, o.OrderID,
       d.Quantity, d.UnitPrice, d.LineTotal, o.TotalAmount AS OrderTotal, TIMESTAMP '2026-06-30 12:00:00' AS CreatedDate
FROM sales_orders o JOIN order_details d ON d.OrderID = o.OrderID
WHERE o.OrderDate >= TIMESTAMP '2026-05-31 12:00:00'
