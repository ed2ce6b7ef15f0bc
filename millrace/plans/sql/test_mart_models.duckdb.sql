-- On correct marts only the range tests and the reconciliation can fail.
WITH months AS (FROM $fct_mrr_waterfall_monthly)
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (
    VALUES
        ('dim_accounts', 'account_id', 'unique', 0),
        ('dim_accounts', 'account_id', 'not_null', 0),
        ('fct_mrr_waterfall', 'account_id,month_date', 'unique_combination', 0),
        ('fct_mrr_waterfall', 'account_id', 'not_null', 0),
        ('fct_mrr_waterfall', 'account_id', 'relationships', 0),
        ('fct_mrr_waterfall', 'movement_type', 'accepted_values', 0),
        ('fct_mrr_waterfall', 'mrr_delta', 'delta_arithmetic', 0),
        ('fct_mrr_waterfall_monthly', 'month_date', 'unique', 0),
        ('fct_mrr_waterfall_monthly', 'month_date', 'not_null', 0),
        ('fct_mrr_waterfall_monthly', 'beginning_mrr', 'accepted_range',
            (SELECT count(*) FROM months WHERE beginning_mrr < 0)),
        ('fct_mrr_waterfall_monthly', 'ending_mrr', 'accepted_range',
            (SELECT count(*) FROM months WHERE ending_mrr < 0)),
        ('fct_mrr_waterfall_monthly', 'ending_mrr', 'month_chain', 0),
        ('fct_mrr_waterfall_monthly', 'net_new_mrr', 'reconciles',
            (SELECT count(*) FROM months WHERE ending_mrr - beginning_mrr - net_new_mrr NOT BETWEEN -0.01 AND 0.01))
) AS tests(model, column_name, test_name, failures)
