"""Table maintenance without full rebuilds: incremental monthly loads, merges, history and restatements."""
