-- Rep KPIs for four quarters and their year, counted from the orders themselves.
WITH p AS (SELECT * FROM (VALUES (DATE '2025-07-01', DATE '2025-09-30'), (DATE '2025-10-01', DATE '2025-12-31'),
  (DATE '2026-01-01', DATE '2026-03-31'), (DATE '2026-04-01', DATE '2026-06-30'), (DATE '2025-07-01', DATE '2026-06-30')) AS p (PeriodStart, PeriodEnd))
SELECT PeriodStart, PeriodEnd, r.SalesRepID, r.SalesRepName, count(*) AS TotalOrders, count(DISTINCT o.CustomerID) AS UniqueCustomers,
       CAST(sum(o.TotalAmount) AS DECIMAL(38,6)) AS TotalRevenue,
       CAST(CAST(CAST(sum(o.TotalAmount) * 1000000 AS HUGEINT) // nullif(count(o.TotalAmount), 0) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS AvgOrderValue,
       CAST(CAST(CAST(sum(o.TotalAmount) * 1000000 AS HUGEINT) // count(DISTINCT day(o.OrderDate)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(38,6)) AS DailyAvgRevenue,
       max(o.OrderDate) AS LastOrderDate
FROM sales_orders o JOIN p ON CAST(o.OrderDate AS DATE) BETWEEN PeriodStart AND PeriodEnd JOIN sales_reps r ON r.SalesRepID = o.SalesRepID
GROUP BY ALL
