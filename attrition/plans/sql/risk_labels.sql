-- Risk level, confidence and dashboard band per logged prediction.
SELECT prediction_id, customerID, model_id, CASE WHEN prediction = 1 THEN 'High' ELSE 'Low' END AS risk_level,
  greatest(probability_class_0, probability_class_1) AS confidence,
  CASE WHEN probability_class_1 IS NULL THEN NULL WHEN probability_class_1 < 0.5 THEN 'Low'
    WHEN probability_class_1 < 0.75 THEN 'Medium' ELSE 'High' END AS band
FROM (SELECT DISTINCT * FROM prediction_log)
