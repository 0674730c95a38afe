-- Five highest-revenue products per cleaned category.
WITH r AS (
  SELECT d.ProductID, CAST(sum(d.LineTotal) AS DECIMAL(38,6)) AS revenue FROM order_details d GROUP BY 1
), k AS (
  SELECT lower(trim(p.Category, E' \t\n\r')) AS category, p.ProductID, p.ProductName, r.revenue,
         CAST(row_number() OVER (PARTITION BY lower(trim(p.Category, E' \t\n\r')) ORDER BY r.revenue DESC, p.ProductID) AS INTEGER) AS rank
  FROM r JOIN products p ON r.ProductID = p.ProductID WHERE r.revenue IS NOT NULL
)
SELECT category, rank, ProductID, ProductName, revenue FROM k WHERE rank <= 5
