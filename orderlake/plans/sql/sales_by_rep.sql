-- Sales KPIs per representative, 2026-01-01..2026-06-30; means truncated at six decimals.
SELECT r.SalesRepID, r.SalesRepName,
       CAST(count(DISTINCT o.OrderID) AS BIGINT) AS TotalOrders,
       CAST(count(DISTINCT o.CustomerID) AS BIGINT) AS UniqueCustomers,
       CAST(sum(o.TotalAmount) AS DECIMAL(38,6)) AS TotalRevenue,
       CAST(CAST(CAST(sum(o.TotalAmount) * 1000000 AS HUGEINT) // nullif(count(o.TotalAmount), 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS AvgOrderValue,
       CAST(CAST(CAST(sum(o.TotalAmount) * 1000000 AS HUGEINT) // count(DISTINCT day(o.OrderDate)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS DailyAvgRevenue,
       max(o.OrderDate) AS LastOrderDate
FROM sales_orders o JOIN sales_reps r ON o.SalesRepID = r.SalesRepID
WHERE o.OrderDate BETWEEN TIMESTAMP '2026-01-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
GROUP BY r.SalesRepID, r.SalesRepName
