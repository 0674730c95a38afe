-- Lines of orders that do not exist, per order id.
SELECT OrderID, count(*) AS lines, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS line_total
FROM order_details d WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.OrderID = d.OrderID)
GROUP BY OrderID
