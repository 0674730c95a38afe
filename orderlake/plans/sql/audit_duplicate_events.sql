-- Events logged more than once under different audit ids.
SELECT min(AuditID) AS AuditID, count(*) AS copies FROM access_audit
GROUP BY Username, DatabaseName, SchemaName, ObjectName, Action, Timestamp, IPAddress, ApplicationName
HAVING count(*) >= 2
