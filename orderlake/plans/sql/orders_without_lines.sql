-- Orders with no line.
SELECT OrderID, OrderDate, TotalAmount FROM sales_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.OrderID = o.OrderID)
