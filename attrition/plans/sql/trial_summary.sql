-- Per study: trials, completed trials and their value statistics, and time range.
WITH t AS (SELECT DISTINCT * FROM tuning_trials),
c AS (SELECT * FROM t WHERE state = 'COMPLETE' AND value IS NOT NULL)
SELECT t.study_name, count(*) AS trials, (SELECT count(*) FROM c WHERE c.study_name = t.study_name) AS completed,
  (SELECT max(value) FROM c WHERE c.study_name = t.study_name) AS best_value,
  (SELECT avg(value) FROM c WHERE c.study_name = t.study_name) AS mean_value,
  (SELECT stddev_pop(value) FROM c WHERE c.study_name = t.study_name) AS std_value,
  (SELECT arg_min(trial_number, (-value, trial_number)) FROM c WHERE c.study_name = t.study_name) AS best_trial,
  min(datetime_start) AS first_start, max(datetime_start) AS last_start
FROM t GROUP BY t.study_name
