-- An expression: whether a filled field is a strictly spelled value of the type named by kind.
CASE kind
    WHEN 'text' THEN true
    WHEN 'boolean' THEN regexp_full_match(field, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]')
    WHEN 'int' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS INTEGER) NOTNULL
    WHEN 'bigint' THEN regexp_full_match(field, '-?\d+') AND try_cast(field AS BIGINT) NOTNULL
    WHEN 'double' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
    WHEN 'money' THEN regexp_full_match(field, '-?\d+(\.\d+)?')
        AND (abs(try_cast(field AS DECIMAL(38, 2))) < 10000000000000000) IS TRUE
    WHEN 'date' THEN field NOT LIKE '0000%' AND regexp_full_match(field, '\d{4}-\d\d-\d\d')
        AND try_cast(field AS DATE) NOTNULL
    WHEN 'timestamp' THEN field NOT LIKE '0000%' AND length(field) = 19
        AND (try_cast(field AS TIMESTAMP)::TEXT = field) IS TRUE
END
