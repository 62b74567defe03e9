-- Outcomes, best score and gain over trial 0 per study.
WITH s AS (
  SELECT study_id, count(*) AS trials, count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
         count(*) FILTER (WHERE state = 'FAIL') AS failed, count(*) FILTER (WHERE state = 'PRUNED') AS pruned,
         min(cv_rmse) AS best_cv_rmse, max(cv_rmse) FILTER (WHERE trial_number = 0) AS baseline_cv_rmse
  FROM tuning_trials GROUP BY study_id)
SELECT s.study_id, trials, complete, failed, pruned, best_cv_rmse,
       (SELECT min(trial_number) FROM tuning_trials t WHERE t.study_id = s.study_id AND t.cv_rmse = s.best_cv_rmse) AS best_trial,
       baseline_cv_rmse, baseline_cv_rmse - best_cv_rmse AS improvement
FROM s
