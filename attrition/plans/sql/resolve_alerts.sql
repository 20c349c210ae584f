-- Alert state with the latest applying resolution.
WITH r AS (SELECT alert_id, resolved_at, resolved_by, row_number() OVER (PARTITION BY alert_id
    ORDER BY resolved_at DESC, resolved_by DESC NULLS LAST) AS rn FROM alert_resolutions)
SELECT a.id, a.alert_type, a.source, a."timestamp", r.alert_id IS NOT NULL AS resolved, r.resolved_at, r.resolved_by,
  r.alert_id IS NULL AS active
FROM (SELECT DISTINCT * FROM alert_log) a LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON a.id = r.alert_id
