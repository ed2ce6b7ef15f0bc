-- The stream ends with the same mart as a full refresh.
FROM $fct_feature_usage_monthly
