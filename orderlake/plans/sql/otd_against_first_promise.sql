-- Delivered orders per rep by current and by first promise, from the change log.
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY ts, seq) AS place, count(*) OVER (PARTITION BY OrderID) AS places
  FROM (SELECT DISTINCT * FROM order_changes WHERE ts <= TIMESTAMP '2026-06-30 12:00:00')
), e AS (SELECT OrderID, coalesce(max(place) FILTER (op = 'I'), 1) AS entered FROM c GROUP BY 1),
f AS (
  SELECT c.OrderID, arg_min(PromisedDeliveryDate, place) AS promise FROM c JOIN e ON e.OrderID = c.OrderID AND place >= entered
  WHERE PromisedDeliveryDate IS NOT NULL GROUP BY 1
)
SELECT SalesRepID, count(*) AS delivered, count(*) FILTER (PromisedDeliveryDate > promise) AS postponed,
       count(*) FILTER (ActualDeliveryDate <= PromisedDeliveryDate) AS on_time_current,
       count(*) FILTER (ActualDeliveryDate <= promise) AS on_time_first,
       count(*) FILTER (ActualDeliveryDate <= PromisedDeliveryDate AND NOT coalesce(ActualDeliveryDate <= promise, false)) AS hidden_late
FROM c LEFT JOIN f ON f.OrderID = c.OrderID WHERE place = places AND op <> 'D' AND ActualDeliveryDate IS NOT NULL
GROUP BY 1
