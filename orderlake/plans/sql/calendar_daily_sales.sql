-- Every day of the calendar with its orders and revenue.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(TIMESTAMP '2021-06-30', TIMESTAMP '2027-07-01', INTERVAL 1 DAY) AS r(d)),
o AS (SELECT CAST(OrderDate AS DATE) AS day, count(*) AS n, sum(TotalAmount) AS total FROM sales_orders GROUP BY 1)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey, d AS Date, year(d) AS Year, quarter(d) AS Quarter,
       month(d) AS Month, monthname(d) AS MonthName, (dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS Week,
       dayofyear(d) AS DayOfYear, day(d) AS DayOfMonth, dayofweek(d) + 1 AS DayOfWeek, dayname(d) AS DayName,
       dayofweek(d) IN (0, 6) AS IsWeekend, false AS IsHoliday, coalesce(o.n, 0) AS orders, o.total AS revenue
FROM days LEFT JOIN o ON o.day = days.d
