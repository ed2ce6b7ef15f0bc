SELECT *, if(is_trial IS TRUE, 0, mrr_amount)::DECIMAL(18, 2) AS revenue_mrr_amount FROM raw_subscriptions
