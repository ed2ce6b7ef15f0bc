SELECT * EXCLUDE (had_mrr_in_earlier_month) FROM $int_account_mrr_changes
