SELECT * REPLACE (nullif(regexp_replace(feedback_text, '\A\p{Zs}+|\p{Zs}+\z', '', 'g'), '') AS feedback_text)
FROM raw_churn_events
