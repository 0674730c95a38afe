-- Audit events whose action the user's roles do not allow on that object.
WITH e AS (
  SELECT AuditID, Username, SchemaName, ObjectName, upper(Action) AS Action, Timestamp FROM access_audit
  WHERE upper(Action) IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'EXECUTE') AND ObjectName IS NOT NULL
), v AS (
  SELECT e.AuditID, bool_or(g.Effect = 'GRANT') AS granted, bool_or(g.Effect = 'DENY') AS denied
  FROM e JOIN role_members m ON lower(m.Username) = lower(e.Username)
  JOIN permission_grants g ON g.RoleName = m.RoleName AND g.SchemaName = e.SchemaName
   AND (g.ObjectName IS NULL OR g.ObjectName = e.ObjectName) AND (g.Action = e.Action OR g.Action = 'CONTROL')
  GROUP BY e.AuditID
)
SELECT e.AuditID, e.Username, e.SchemaName, e.ObjectName, e.Action, e.Timestamp
FROM e LEFT JOIN v ON e.AuditID = v.AuditID WHERE NOT coalesce(v.granted AND NOT v.denied, false)
