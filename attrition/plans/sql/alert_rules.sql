-- Alerts passing the default rules: severity at least MEDIUM.
SELECT id, alert_type, severity, source, "timestamp", severity IN ('MEDIUM', 'HIGH', 'CRITICAL') AS passes
FROM (SELECT DISTINCT * FROM alert_log)
