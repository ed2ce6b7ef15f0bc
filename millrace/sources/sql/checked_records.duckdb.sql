-- The record lines of the five known extracts, each with whether it is readable.
WITH layouts (file_name, kinds) AS (
    VALUES
        ('accounts.csv', split('bigint text text text date text text int boolean boolean', ' ')),
        ('subscriptions.csv',
            split('bigint bigint date date text int money money boolean boolean boolean boolean text boolean', ' ')),
        ('feature_usage.csv', split('bigint bigint date text int int int boolean', ' ')),
        ('support_tickets.csv', split('bigint bigint timestamp timestamp int text int int boolean', ' ')),
        ('churn_events.csv', split('bigint bigint date text money boolean boolean boolean text', ' '))
), records AS (
    FROM $extract_records JOIN layouts USING (file_name)
), misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM records)
    WHERE field NOTNULL AND NOT $field_fits
)
SELECT line_id, file_name, fields, (len(fields) = len(kinds) AND line_id NOT IN (FROM misfits)) IS TRUE AS is_readable
FROM records
