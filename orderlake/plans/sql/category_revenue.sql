-- Lines, quantity and line revenue per cleaned category.
SELECT lower(trim(p.Category, E' \t\n\r')) AS category, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(d.Quantity) AS DECIMAL(38,6)) AS quantity, CAST(sum(d.LineTotal) AS DECIMAL(38,6)) AS revenue
FROM order_details d JOIN products p ON d.ProductID = p.ProductID
GROUP BY 1
