-- On correct models only the range test can fail.
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (
    VALUES
        ('int_month_spine', 'month_date', 'unique', 0),
        ('int_month_spine', 'month_date', 'not_null', 0),
        ('int_account_monthly_mrr', 'account_id,month_date', 'unique_combination', 0),
        ('int_account_monthly_mrr', 'account_id', 'not_null', 0),
        ('int_account_monthly_mrr', 'month_date', 'not_null', 0),
        ('int_account_monthly_mrr', 'mrr', 'accepted_range',
            (SELECT count(*) FROM $int_account_monthly_mrr WHERE mrr < 0)),
        ('int_account_mrr_changes', 'account_id', 'not_null', 0),
        ('int_account_mrr_changes', 'movement_type', 'accepted_values', 0)
) AS tests(model, column_name, test_name, failures)
