-- Monthly cohort retention by first order month.
WITH a AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', OrderDate) AS DATE) AS month FROM sales_orders WHERE CustomerID IS NOT NULL
), c AS (SELECT CustomerID, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
k AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS month_offset, count(*) AS active
  FROM a JOIN c ON a.CustomerID = c.CustomerID GROUP BY 1, 2
)
SELECT k.cohort, k.month_offset, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(k.active AS BIGINT) AS active,
       CAST(CAST((CAST(k.active AS HUGEINT) * 20000 + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(7,4)) AS retention
FROM k JOIN s ON k.cohort = s.cohort
