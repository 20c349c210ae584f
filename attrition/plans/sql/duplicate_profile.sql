-- Rows beyond the first copy of each exact duplicate.
WITH c AS (SELECT (SELECT count(*) FROM subscriber_extracts) AS n,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_extracts)) AS d)
SELECT 'duplicates' AS "check", NULL::VARCHAR AS "column", 'duplicate_count' AS metric, (n - d)::DOUBLE AS value,
  CASE WHEN n - d > 0 THEN 'warning' ELSE 'info' END AS severity FROM c
UNION ALL
SELECT 'duplicates', NULL, 'duplicate_percent', CASE WHEN n > 0 THEN 100.0 * (n - d) / n ELSE 0 END,
  CASE WHEN n - d > 0 THEN 'warning' ELSE 'info' END FROM c
