-- Run counts overall and by stage, type and name.
WITH runs AS (SELECT DISTINCT * FROM model_runs)
SELECT 'all' AS dimension, 'total' AS value, count(*) AS n FROM runs
UNION ALL SELECT 'stage', stage, count(*) FROM runs GROUP BY stage
UNION ALL SELECT 'model_type', model_type, count(*) FROM runs GROUP BY model_type
UNION ALL SELECT 'model_name', model_name, count(*) FROM runs GROUP BY model_name
