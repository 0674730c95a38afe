-- Orders whose total differs from the sum of their line totals.
WITH l AS (SELECT OrderID, count(*) AS lines, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS lines_total FROM order_details GROUP BY OrderID)
SELECT o.OrderID, o.TotalAmount, l.lines, l.lines_total, CAST(o.TotalAmount - l.lines_total AS DECIMAL(38,6)) AS difference
FROM sales_orders o JOIN l ON o.OrderID = l.OrderID
WHERE o.TotalAmount IS DISTINCT FROM l.lines_total
