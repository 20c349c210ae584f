-- The ten newest alerts.
SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC, message DESC) AS rank, id, alert_type, severity,
  source, "timestamp"
FROM (SELECT DISTINCT * FROM alert_log) ORDER BY "timestamp" DESC, id DESC, message DESC LIMIT 10
