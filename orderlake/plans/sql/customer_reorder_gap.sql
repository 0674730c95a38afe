-- Customers whose days since their last order exceed three times their median gap between order dates.
WITH k AS (
  SELECT o.CustomerID, CAST(o.OrderDate AS DATE) AS day FROM sales_orders o
  WHERE o.OrderDate <= TIMESTAMP '2026-06-30 12:00:00' AND o.CustomerID IN (SELECT CustomerID FROM customers)
), d AS (SELECT DISTINCT CustomerID, day FROM k),
g AS (SELECT CustomerID, date_diff('day', lag(day) OVER (PARTITION BY CustomerID ORDER BY day), day) AS gap FROM d),
r AS (
  SELECT CustomerID, gap, row_number() OVER (PARTITION BY CustomerID ORDER BY gap) AS rn, count(*) OVER (PARTITION BY CustomerID) AS n
  FROM g WHERE gap IS NOT NULL
),
m AS (SELECT CustomerID, CAST(min(CASE WHEN rn >= ceil(n / 2) THEN gap END) AS INTEGER) AS median_gap_days FROM r GROUP BY 1),
p AS (SELECT CustomerID, count(*) AS orders, max(day) AS last_order_date FROM k GROUP BY 1)
SELECT p.CustomerID, c.CustomerName, p.orders, p.last_order_date, m.median_gap_days,
       CAST(date_diff('day', p.last_order_date, DATE '2026-06-30') AS INTEGER) AS days_since_last
FROM p JOIN m ON p.CustomerID = m.CustomerID JOIN customers c ON c.CustomerID = p.CustomerID
WHERE date_diff('day', p.last_order_date, DATE '2026-06-30') > 3 * m.median_gap_days
