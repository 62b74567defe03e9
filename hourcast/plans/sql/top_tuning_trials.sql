-- Ten best completed trials per study.
SELECT study_id, CAST(row_number() OVER (PARTITION BY study_id ORDER BY cv_rmse ASC NULLS LAST, trial_number) AS INT) AS rank,
       trial_number, cv_rmse, num_leaves, learning_rate, n_estimators, min_child_samples, feature_fraction,
       bagging_fraction, bagging_freq, reg_alpha, reg_lambda
FROM tuning_trials WHERE state = 'COMPLETE'
QUALIFY rank <= 10
