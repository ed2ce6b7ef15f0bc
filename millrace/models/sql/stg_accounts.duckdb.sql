SELECT * RENAME (plan_tier AS signup_plan_tier, seats AS signup_seats, churn_flag AS has_ever_churned) FROM raw_accounts
