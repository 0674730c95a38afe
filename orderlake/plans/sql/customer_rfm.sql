-- Recency, frequency and monetary scores per known customer at 2026-06-30 12:00.
WITH p AS (
  SELECT o.CustomerID,
         CAST(date_diff('day', CAST(max(o.OrderDate) AS DATE), DATE '2026-06-30') AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, CAST(sum(o.TotalAmount) AS DECIMAL(38,6)) AS monetary
  FROM sales_orders o WHERE o.OrderDate <= TIMESTAMP '2026-06-30 12:00:00'
    AND o.CustomerID IN (SELECT CustomerID FROM customers)
  GROUP BY 1
)
SELECT CustomerID, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CASE WHEN monetary IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (PARTITION BY monetary IS NULL ORDER BY monetary ASC) - 1)
            / count(*) OVER (PARTITION BY monetary IS NULL)) AS INTEGER) END AS m_score
FROM p
