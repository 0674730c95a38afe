-- Events per 15-minute window (aligned to midnight) and upper-cased action.
SELECT time_bucket(INTERVAL 15 MINUTE, Timestamp, TIMESTAMP '2000-01-01 00:00:00') AS window_start, upper(Action) AS Action, count(*) AS events
FROM access_audit WHERE Timestamp IS NOT NULL GROUP BY 1, 2
