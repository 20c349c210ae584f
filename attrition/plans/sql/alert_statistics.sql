-- Alert totals by status, listed severity and type (zeros kept), and in the last day and week.
WITH a AS (SELECT DISTINCT * FROM alert_log),
r AS (SELECT DISTINCT alert_id FROM alert_resolutions),
s AS (SELECT a.*, r.alert_id IS NOT NULL AS resolved FROM a LEFT JOIN r ON a.id = r.alert_id),
m AS (SELECT max("timestamp") AS as_of FROM a),
dims(dimension, value) AS (VALUES ('status', 'total'), ('status', 'active'), ('status', 'resolved'),
  ('severity', 'LOW'), ('severity', 'MEDIUM'), ('severity', 'HIGH'), ('severity', 'CRITICAL'),
  ('type', 'DATA_DRIFT'), ('type', 'MODEL_DEGRADATION'), ('type', 'THRESHOLD_BREACH'), ('type', 'SYSTEM_ERROR'),
  ('type', 'INFRASTRUCTURE'), ('window', '24h'), ('window', '7d'))
SELECT d.dimension, d.value, (SELECT count(*) FROM s, m WHERE
    (d.dimension = 'status' AND (d.value = 'total' OR (d.value = 'active' AND NOT resolved)
       OR (d.value = 'resolved' AND resolved)))
    OR (d.dimension = 'severity' AND severity = d.value)
    OR (d.dimension = 'type' AND alert_type = d.value)
    OR (d.dimension = 'window' AND d.value = '24h' AND "timestamp" >= as_of - INTERVAL 24 HOURS)
    OR (d.dimension = 'window' AND d.value = '7d' AND "timestamp" >= as_of - INTERVAL 7 DAYS)) AS n
FROM dims d
