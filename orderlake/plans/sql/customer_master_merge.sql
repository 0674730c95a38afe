-- Customers of one normalised name under their smallest id, with all their orders.
WITH k AS (SELECT CustomerID, regexp_replace(regexp_replace(CustomerName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[ \t\n\r\f\x0B]+', ' ', 'g') AS name FROM customers),
m AS (SELECT CustomerID, name, CASE WHEN name <> '' THEN min(CustomerID) OVER (PARTITION BY lower(name)) ELSE CustomerID END AS keeper FROM k)
SELECT s.CustomerID, s.name AS CustomerName, count(DISTINCT m.CustomerID) AS merged_ids, count(o.OrderID) AS orders,
       sum(o.TotalAmount) AS revenue, max(o.OrderDate) AS last_order
FROM m s JOIN m ON m.keeper = s.CustomerID LEFT JOIN sales_orders o ON o.CustomerID = m.CustomerID
GROUP BY s.CustomerID, s.name
