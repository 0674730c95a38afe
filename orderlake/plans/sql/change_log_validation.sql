-- Change-log problems: conflicting seq, clocks behind, impossible operations by seq order.
WITH d AS (SELECT DISTINCT * FROM order_changes),
s AS (SELECT seq, count(*) AS variants, min(OrderID) AS OrderID FROM d GROUP BY seq),
o AS (SELECT DISTINCT ON (seq) seq, ts, op, OrderID FROM d ORDER BY seq, ts, op, OrderID),
l AS (SELECT *, lag(ts) OVER (PARTITION BY OrderID ORDER BY seq) AS pts, last_value(CASE WHEN op IN ('I', 'D') THEN op END IGNORE NULLS) OVER (PARTITION BY OrderID ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pop FROM o)
SELECT seq, OrderID, 'seq_conflict' AS issue FROM s WHERE variants > 1
UNION ALL SELECT seq, OrderID, 'ts_behind' FROM l WHERE ts < pts
UNION ALL SELECT seq, OrderID, 'update_missing' FROM l WHERE op = 'U' AND coalesce(pop = 'I', false) = false
UNION ALL SELECT seq, OrderID, 'delete_missing' FROM l WHERE op = 'D' AND coalesce(pop = 'I', false) = false
UNION ALL SELECT seq, OrderID, 'insert_existing' FROM l WHERE op = 'I' AND coalesce(pop = 'I', false)
