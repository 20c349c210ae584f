-- Alerts of the last 24 hours by type and severity, per type and overall.
WITH a AS (SELECT DISTINCT * FROM alert_log),
w AS (SELECT * FROM a WHERE "timestamp" >= (SELECT max("timestamp") FROM a) - INTERVAL 24 HOURS)
SELECT alert_type, severity, count(*) AS n FROM w GROUP BY ROLLUP (alert_type, severity)
