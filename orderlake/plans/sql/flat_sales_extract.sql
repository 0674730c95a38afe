-- Every order line with what is known of its order, customer, rep and product.
SELECT d.OrderID, o.OrderDate, o.CustomerID, regexp_replace(c.CustomerName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS CustomerName,
       o.SalesRepID, regexp_replace(r.SalesRepName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS SalesRepName,
       d.ProductID, regexp_replace(p.ProductName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS ProductName,
       lower(regexp_replace(p.Category, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')) AS Category, d.Quantity, d.UnitPrice, d.LineTotal,
       CASE WHEN o.OrderID IS NOT NULL THEN CASE WHEN o.ActualDeliveryDate IS NULL AND o.PromisedDeliveryDate < TIMESTAMP '2026-06-30 12:00:00' THEN 'Late'
            WHEN o.ActualDeliveryDate IS NULL THEN 'Pending' WHEN o.ActualDeliveryDate <= o.PromisedDeliveryDate THEN 'On-Time' ELSE 'Late' END END AS DeliveryStatus
FROM order_details d LEFT JOIN sales_orders o ON o.OrderID = d.OrderID LEFT JOIN customers c ON c.CustomerID = o.CustomerID
LEFT JOIN sales_reps r ON r.SalesRepID = o.SalesRepID LEFT JOIN products p ON p.ProductID = d.ProductID
