-- Lines whose total differs from quantity x unit price.
WITH e AS (
  SELECT *, CAST(Quantity * UnitPrice AS DECIMAL(38,12)) AS expected FROM order_details
  WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND LineTotal IS NOT NULL
)
SELECT OrderID, ProductID, Quantity, UnitPrice, LineTotal, expected,
       CAST(LineTotal - expected AS DECIMAL(38,12)) AS difference,
       CAST(CASE WHEN expected = 0 THEN NULL ELSE
         sign(CAST((expected - LineTotal) * 1000000000000 AS HUGEINT)) * sign(CAST(expected * 1000000000000 AS HUGEINT))
         * ((abs(CAST((expected - LineTotal) * 1000000000000 AS HUGEINT)) * 10000 * 2 + abs(CAST(expected * 1000000000000 AS HUGEINT)))
            // (2 * abs(CAST(expected * 1000000000000 AS HUGEINT)))) END AS DECIMAL(38,0)) * 0.01 AS discount_pct
FROM e WHERE LineTotal <> expected
