-- Access before 07:00, from 19:00 or at weekends, per lower-cased login and day.
SELECT lower(Username) AS Username, CAST(Timestamp AS DATE) AS day, count(*) AS events,
       count(DISTINCT CASE WHEN SchemaName IS NOT NULL AND ObjectName IS NOT NULL THEN (SchemaName, ObjectName) END) AS objects,
       count(*) FILTER (WHERE upper(Action) IN ('INSERT', 'UPDATE', 'DELETE')) AS writes
FROM access_audit
WHERE Timestamp IS NOT NULL AND (hour(Timestamp) < 7 OR hour(Timestamp) >= 19 OR dayofweek(Timestamp) IN (0, 6))
GROUP BY 1, 2
