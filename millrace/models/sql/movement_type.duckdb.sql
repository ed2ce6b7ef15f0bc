-- An expression: the movement from prior_mrr to current_mrr.
CASE sign(prior_mrr)
    WHEN 0 THEN CASE sign(current_mrr)
        WHEN 0 THEN 'no_activity'
        WHEN 1 THEN if(had_mrr_in_earlier_month, 'reactivation', 'new')
        ELSE 'retained'
    END
    WHEN 1 THEN CASE
        WHEN current_mrr = 0 THEN 'churn'
        WHEN mrr_delta < 0 THEN 'contraction'
        WHEN mrr_delta > 0 THEN 'expansion'
        ELSE 'retained'
    END
    ELSE 'retained'
END
