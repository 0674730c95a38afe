-- Orders with a NULL or unknown customer.
SELECT o.OrderID, o.CustomerID, CASE WHEN o.CustomerID IS NULL THEN 'null' ELSE 'unknown' END AS reason, o.OrderDate, o.TotalAmount
FROM sales_orders o LEFT JOIN customers c ON o.CustomerID = c.CustomerID
WHERE o.CustomerID IS NULL OR c.CustomerID IS NULL
