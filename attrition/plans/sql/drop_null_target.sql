-- Rows with a Yes or No label, as 1 or 0.
SELECT customerID, snapshot_at, loaded_at, label FROM (
  SELECT *, CASE lower(trim(Churn)) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label FROM subscriber_extracts)
WHERE label IS NOT NULL
