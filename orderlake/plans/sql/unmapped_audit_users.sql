-- Logins in the audit log that hold no role.
SELECT lower(Username) AS Username, count(*) AS events, min(Timestamp) AS first_seen, max(Timestamp) AS last_seen
FROM access_audit a WHERE NOT EXISTS (SELECT 1 FROM role_members m WHERE lower(m.Username) = lower(a.Username))
GROUP BY 1
