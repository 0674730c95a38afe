-- Fact lines and revenue per day of week (Sunday 1), calendar 2021-06-30 to 2027-06-30.
WITH f AS (
  SELECT CAST(o.OrderDate AS DATE) AS d, l.LineTotal
  FROM sales_orders o JOIN order_details l ON l.OrderID = o.OrderID
  WHERE o.OrderDate >= TIMESTAMP '2016-07-03 12:00:00'
)
SELECT CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek, dayname(d) AS DayName, dayofweek(d) IN (0, 6) AS IsWeekend,
       count(*) AS lines, CAST(sum(LineTotal) AS DECIMAL(38,6)) AS revenue
FROM f WHERE d BETWEEN DATE '2021-06-30' AND DATE '2027-06-30'
GROUP BY 1, 2, 3
