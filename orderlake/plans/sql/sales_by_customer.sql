-- Customer analysis 2026-01-01..2026-06-30.
SELECT c.CustomerID, c.CustomerName,
       CAST(count(*) AS BIGINT) AS OrderCount,
       CAST(sum(o.TotalAmount) AS DECIMAL(38,6)) AS TotalSpent,
       CAST(CAST(CAST(sum(o.TotalAmount) * 1000000 AS HUGEINT) // nullif(count(o.TotalAmount), 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS AvgOrderValue,
       max(o.OrderDate) AS LastPurchaseDate
FROM sales_orders o JOIN customers c ON o.CustomerID = c.CustomerID
WHERE o.OrderDate BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
GROUP BY c.CustomerID, c.CustomerName
