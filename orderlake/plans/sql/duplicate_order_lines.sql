-- Identical order lines stored two or more times.
SELECT OrderID, ProductID, Quantity, UnitPrice, LineTotal, count(*) AS copies
FROM order_details GROUP BY ALL HAVING count(*) >= 2
