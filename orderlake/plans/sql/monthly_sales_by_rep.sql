-- Orders and revenue per raw rep id and calendar month over the whole history.
SELECT SalesRepID, CAST(date_trunc('month', OrderDate) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(TotalAmount) AS DECIMAL(38,6)) AS revenue
FROM sales_orders GROUP BY 1, 2
