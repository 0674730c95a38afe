-- Backups kept at 2026-06-30 12:00:00, each counted from the states at its own time, and the steps that restore 2026-06-15 13:20:00.
WITH changes AS (SELECT DISTINCT * FROM order_changes),
versions AS (
  SELECT *, lead(ts) OVER (PARTITION BY OrderID ORDER BY ts, seq) AS ended,
         row(CustomerID, SalesRepID, OrderDate, PromisedDeliveryDate, ActualDeliveryDate, OrderStatus, TotalAmount) AS payload
  FROM changes
), fulls AS (SELECT unnest(generate_series(TIMESTAMP '2026-04-01 02:00:00', TIMESTAMP '2026-06-30 12:00:00', INTERVAL 1 DAY)) AS taken_at),
differentials AS (
  SELECT taken_at, (SELECT max(f.taken_at) FROM fulls f WHERE f.taken_at < d.taken_at) AS base
  FROM (SELECT unnest(generate_series(TIMESTAMP '2026-05-31 06:00:00', TIMESTAMP '2026-06-30 12:00:00', INTERVAL 6 HOUR)) AS taken_at) d
), logs AS (SELECT unnest(generate_series(TIMESTAMP '2026-05-31 03:00:00', TIMESTAMP '2026-06-30 12:00:00', INTERVAL 15 MINUTE)) AS taken_at),
old AS (SELECT d.taken_at, v.OrderID, v.payload FROM differentials d JOIN versions v ON v.op <> 'D' AND v.ts <= d.base AND (v.ended IS NULL OR v.ended > d.base)),
new AS (SELECT d.taken_at, v.OrderID, v.payload FROM differentials d JOIN versions v ON v.op <> 'D' AND v.ts <= d.taken_at AND (v.ended IS NULL OR v.ended > d.taken_at)),
differing AS (
  SELECT taken_at, count(*) AS n FROM old FULL JOIN new USING (taken_at, OrderID)
  WHERE (old.payload IS NULL) <> (new.payload IS NULL) OR old.payload IS DISTINCT FROM new.payload GROUP BY taken_at
), backups AS (
  SELECT 'full' AS kind, f.taken_at, strftime(f.taken_at, '%Y%m%d') AS label, count(v.OrderID) AS row_count
  FROM fulls f LEFT JOIN versions v ON v.op <> 'D' AND v.ts <= f.taken_at AND (v.ended IS NULL OR v.ended > f.taken_at)
  WHERE f.taken_at >= TIMESTAMP '2026-05-31 03:00:00' GROUP BY f.taken_at
  UNION ALL
  SELECT 'differential', taken_at, strftime(taken_at, '%Y%m%d_%H%M%S'), coalesce(n, 0) FROM differentials LEFT JOIN differing USING (taken_at)
  UNION ALL
  SELECT 'log', l.taken_at, strftime(l.taken_at, '%Y%m%d_%H%M%S'), count(DISTINCT c.seq)
  FROM logs l LEFT JOIN changes c ON c.ts > l.taken_at - INTERVAL 15 MINUTE AND c.ts <= l.taken_at GROUP BY l.taken_at
)
SELECT kind, taken_at, label, row_count,
       CAST(CASE WHEN kind = 'full' AND label = '20260615' THEN 1
                 WHEN kind = 'differential' AND label = '20260615_120000' THEN 2
                 WHEN kind = 'log' AND taken_at > TIMESTAMP '2026-06-15 12:00:00' AND taken_at <= TIMESTAMP '2026-06-15 13:30:00'
                 THEN 2 + date_diff('minute', TIMESTAMP '2026-06-15 12:00:00', taken_at) // 15 END AS INTEGER) AS restore_step
FROM backups
