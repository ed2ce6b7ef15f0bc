SELECT *, closed_at NOTNULL AS is_resolved FROM raw_support_tickets
