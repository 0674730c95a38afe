-- Sales for every subset of quarter, cleaned category and rep.
WITH l AS (
  SELECT CAST(date_trunc('quarter', o.OrderDate) AS DATE) AS quarter, lower(trim(p.Category, E' \t\n\r')) AS category, o.SalesRepID,
         o.OrderID, o.CustomerID, d.Quantity, d.LineTotal
  FROM order_details d JOIN sales_orders o ON o.OrderID = d.OrderID LEFT JOIN products p ON p.ProductID = d.ProductID
)
SELECT grouping(quarter) = 0 AS by_quarter, grouping(category) = 0 AS by_category, grouping(SalesRepID) = 0 AS by_rep,
       quarter, category, SalesRepID, count(*) AS lines, count(DISTINCT OrderID) AS orders, count(DISTINCT CustomerID) AS customers,
       CAST(sum(Quantity) AS DECIMAL(38,6)) AS quantity, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
FROM l GROUP BY CUBE (quarter, category, SalesRepID)
