-- Running best cv_rmse per study.
SELECT study_id, trial_number, state, cv_rmse,
       min(cv_rmse) OVER (PARTITION BY study_id ORDER BY trial_number ROWS UNBOUNDED PRECEDING) AS best_cv_rmse
FROM tuning_trials
