-- Audit events of one login, ignoring case.
SELECT * FROM access_audit WHERE lower(Username) = lower('svc\bi_loader')
