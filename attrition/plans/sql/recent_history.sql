-- The ten newest performance records per model.
SELECT model_version, recency, "timestamp", accuracy, f1_score, roc_auc, data_size FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY "timestamp" DESC) AS recency
  FROM (SELECT DISTINCT * FROM metric_history)) WHERE recency <= 10
