-- Audit events from 2026-06-01 to before 2026-06-08.
SELECT * FROM access_audit WHERE Timestamp >= TIMESTAMP '2026-06-01 00:00:00' AND Timestamp < TIMESTAMP '2026-06-08 00:00:00'
