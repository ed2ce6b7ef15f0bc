SELECT * RENAME (table_name AS model) FROM $test_sources
UNION ALL BY NAME
SELECT *, 'error' AS severity
FROM (FROM $test_staging_models UNION ALL FROM $test_intermediate_models UNION ALL FROM $test_mart_models)
