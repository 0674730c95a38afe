-- Which step follows which in an order's changes, with nearest-rank percentiles of the hours between.
WITH p AS (
  SELECT *, lag(seq) OVER w AS pseq, lag(op) OVER w AS pop, lag(ActualDeliveryDate) OVER w AS pact, lag(PromisedDeliveryDate) OVER w AS pprom,
         lag(SalesRepID) OVER w AS prep, lag(TotalAmount) OVER w AS pamount
  FROM (SELECT DISTINCT * FROM order_changes) WINDOW w AS (PARTITION BY OrderID ORDER BY ts, seq)
), s AS (
  SELECT OrderID, ts, seq, CASE WHEN op = 'D' THEN 'deleted' WHEN op = 'I' OR pseq IS NULL OR pop = 'D' THEN 'created'
    WHEN ActualDeliveryDate IS NOT NULL AND pact IS NULL THEN 'delivered'
    WHEN PromisedDeliveryDate IS DISTINCT FROM pprom THEN 'promise moved'
    WHEN SalesRepID IS DISTINCT FROM prep THEN 'rep changed'
    WHEN TotalAmount IS DISTINCT FROM pamount THEN 'amount changed' ELSE 'other' END AS step
  FROM p
), n AS (
  SELECT step, lead(step) OVER w AS next_step, CAST(floor(epoch(lead(ts) OVER w - ts) / 3600) AS BIGINT) AS hours
  FROM s WINDOW w AS (PARTITION BY OrderID ORDER BY ts, seq)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY step, next_step ORDER BY hours) AS rn, count(*) OVER (PARTITION BY step, next_step) AS n FROM n
)
SELECT step, next_step, count(*) AS transitions, min(hours) FILTER (rn * 2 >= n) AS median_hours, min(hours) FILTER (rn * 10 >= n * 9) AS p90_hours
FROM r GROUP BY ALL
