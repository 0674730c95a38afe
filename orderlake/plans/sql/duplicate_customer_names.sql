-- Customers sharing a normalised name with another id.
WITH k AS (
  SELECT CustomerID, CustomerName,
         lower(regexp_replace(regexp_replace(CustomerName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[ \t\n\r\f\x0B]+', ' ', 'g')) AS name_key
  FROM customers WHERE CustomerName IS NOT NULL
), g AS (SELECT name_key, count(DISTINCT CustomerID) AS group_size FROM k GROUP BY 1 HAVING count(DISTINCT CustomerID) >= 2)
SELECT k.CustomerID, k.CustomerName, k.name_key, g.group_size FROM k JOIN g ON k.name_key = g.name_key
