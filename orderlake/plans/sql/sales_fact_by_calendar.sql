-- Fact lines of all history per calendar year and month (calendar 2021-06-30 to 2027-06-30).
WITH f AS (
  SELECT o.OrderID, CAST(o.OrderDate AS DATE) AS d, l.Quantity, l.LineTotal
  FROM sales_orders o JOIN order_details l ON l.OrderID = o.OrderID
  WHERE o.OrderDate >= TIMESTAMP '2016-07-03 12:00:00'
)
SELECT CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month, monthname(d) AS MonthName,
       count(*) AS lines, count(DISTINCT OrderID) AS orders,
       CAST(sum(Quantity) AS DECIMAL(38,6)) AS quantity, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
FROM f WHERE d BETWEEN DATE '2021-06-30' AND DATE '2027-06-30'
GROUP BY 1, 2, 3
