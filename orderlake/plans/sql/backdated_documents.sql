-- Documents dated more than seven days before the latest date of a lower-numbered document.
WITH p AS (
  SELECT DocEntry, DocDate, max(DocDate) OVER (ORDER BY DocEntry ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM source_headers
)
SELECT DocEntry, DocDate, prior_max, CAST(date_diff('day', CAST(DocDate AS DATE), CAST(prior_max AS DATE)) AS INTEGER) AS days_back
FROM p WHERE prior_max > DocDate + INTERVAL 7 DAY
