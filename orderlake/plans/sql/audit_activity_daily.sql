-- Daily events and distinct objects per login and action.
SELECT CAST(Timestamp AS DATE) AS day, lower(Username) AS Username, upper(Action) AS Action, count(*) AS events,
       count(DISTINCT CASE WHEN SchemaName IS NOT NULL AND ObjectName IS NOT NULL THEN (SchemaName, ObjectName) END) AS objects
FROM access_audit WHERE Timestamp IS NOT NULL GROUP BY 1, 2, 3
