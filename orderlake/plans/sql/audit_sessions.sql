-- Sessions per login with a 30-minute inactivity gap; events with equal times share a session.
WITH t AS (
  SELECT DISTINCT lower(Username) AS Username, Timestamp FROM access_audit WHERE Timestamp IS NOT NULL
), g AS (
  SELECT *, lag(Timestamp) OVER (PARTITION BY Username ORDER BY Timestamp) AS prev FROM t
), s AS (
  SELECT Username, Timestamp,
         sum(CASE WHEN prev IS NULL OR Timestamp > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY Username ORDER BY Timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
), e AS (
  SELECT lower(a.Username) AS Username, a.Timestamp, a.SchemaName, a.ObjectName, s.sid
  FROM access_audit a JOIN s ON lower(a.Username) = s.Username AND a.Timestamp = s.Timestamp
)
SELECT Username, min(Timestamp) AS session_start, max(Timestamp) AS session_end, count(*) AS events,
       count(DISTINCT CASE WHEN SchemaName IS NOT NULL AND ObjectName IS NOT NULL THEN (SchemaName, ObjectName) END) AS objects
FROM e GROUP BY Username, sid
