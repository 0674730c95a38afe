-- Customers with an order in the trailing 90 days per rep and day, and those gained and lost since the day before.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-06-30', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT DISTINCT SalesRepID, CustomerID, CAST(OrderDate AS DATE) AS d FROM sales_orders WHERE SalesRepID IS NOT NULL AND CustomerID IS NOT NULL),
act AS (SELECT DISTINCT SalesRepID, CustomerID, day FROM o JOIN days ON d BETWEEN day - 89 AND day),
moves AS (
  SELECT coalesce(a.SalesRepID, b.SalesRepID) AS SalesRepID, coalesce(a.day, b.day + 1) AS day,
         count(a.day) AS active, count(*) FILTER (b.day IS NULL) AS gained, count(*) FILTER (a.day IS NULL) AS lost
  FROM act a FULL JOIN act b ON a.SalesRepID = b.SalesRepID AND a.CustomerID = b.CustomerID AND a.day = b.day + 1 GROUP BY 1, 2
)
SELECT r.SalesRepID, days.day, coalesce(active, 0) AS active, coalesce(gained, 0) AS gained, coalesce(lost, 0) AS lost
FROM (SELECT DISTINCT SalesRepID FROM sales_orders WHERE SalesRepID IS NOT NULL) r CROSS JOIN days
LEFT JOIN moves m ON m.SalesRepID = r.SalesRepID AND m.day = days.day
WHERE days.day >= DATE '2025-07-01'
