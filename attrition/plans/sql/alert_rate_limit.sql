-- Greedy rate limit per (type, source): a passing alert is sent when the last sent alert of
-- its key lies at least the type's limit before it.
WITH RECURSIVE a AS (SELECT DISTINCT * FROM alert_log),
r AS (SELECT id, alert_type, source, "timestamp", message, severity IN ('MEDIUM', 'HIGH', 'CRITICAL') AS passes,
    CASE alert_type WHEN 'DATA_DRIFT' THEN 30 WHEN 'MODEL_DEGRADATION' THEN 60 WHEN 'THRESHOLD_BREACH' THEN 15
      WHEN 'SYSTEM_ERROR' THEN 5 ELSE 15 END AS lim FROM a),
p AS (SELECT *, row_number() OVER (PARTITION BY alert_type, source ORDER BY "timestamp", id, message) AS rn
  FROM r WHERE passes),
scan(alert_type, source, rn, last_sent, sent) AS (
  SELECT alert_type, source, rn, "timestamp", true FROM p WHERE rn = 1
  UNION ALL
  SELECT p.alert_type, p.source, p.rn,
    CASE WHEN p."timestamp" >= s.last_sent + to_minutes(p.lim) THEN p."timestamp" ELSE s.last_sent END,
    p."timestamp" >= s.last_sent + to_minutes(p.lim)
  FROM scan s JOIN p ON p.alert_type = s.alert_type AND p.source = s.source AND p.rn = s.rn + 1)
SELECT p.id, p.alert_type, p.source, p."timestamp", p.passes, s.sent
FROM p JOIN scan s ON p.alert_type = s.alert_type AND p.source = s.source AND p.rn = s.rn
UNION ALL
SELECT id, alert_type, source, "timestamp", passes, false AS sent FROM r WHERE NOT passes
