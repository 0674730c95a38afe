-- Product pairs held together by ten orders or more.
WITH h AS (SELECT DISTINCT OrderID, ProductID FROM order_details WHERE ProductID IS NOT NULL),
p AS (SELECT ProductID, CAST(count(*) AS HUGEINT) AS n FROM h GROUP BY 1),
t AS (SELECT a.ProductID, b.ProductID AS OtherProductID, CAST(count(*) AS HUGEINT) AS n FROM h a JOIN h b ON b.OrderID = a.OrderID AND a.ProductID < b.ProductID
      GROUP BY 1, 2 HAVING count(*) >= 10),
u AS (SELECT t.*, a.n AS x, b.n AS y, (SELECT count(DISTINCT OrderID) FROM h) AS orders
      FROM t JOIN p a ON a.ProductID = t.ProductID JOIN p b ON b.ProductID = t.OtherProductID)
SELECT ProductID, OtherProductID, n AS orders_together, CAST((n * 20000 + x) // (2 * x) AS DECIMAL(30,0)) * 0.0001 AS confidence,
       CAST((n * 20000 + y) // (2 * y) AS DECIMAL(30,0)) * 0.0001 AS confidence_back,
       CAST((n * orders * 20000 + x * y) // (2 * x * y) AS DECIMAL(30,0)) * 0.0001 AS lift
FROM u
