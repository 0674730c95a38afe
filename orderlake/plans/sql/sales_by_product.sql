-- Product sales 2026-01-01..2026-06-30: revenue is quantity x unit price, each product rounded to 11 decimals.
SELECT p.ProductID, p.ProductName, p.Category,
       CAST(sum(d.Quantity) AS DECIMAL(38,6)) AS TotalQuantity,
       CAST(sum(CAST(d.Quantity * d.UnitPrice AS DECIMAL(38,11))) AS DECIMAL(38,11)) AS TotalRevenue,
       CAST(CAST(CAST(sum(d.UnitPrice) * 1000000 AS HUGEINT) // nullif(count(d.UnitPrice), 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS AvgUnitPrice,
       CAST(count(DISTINCT d.OrderID) AS BIGINT) AS OrderCount
FROM order_details d
JOIN sales_orders o ON d.OrderID = o.OrderID
JOIN products p ON d.ProductID = p.ProductID
WHERE o.OrderDate BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
GROUP BY p.ProductID, p.ProductName, p.Category
