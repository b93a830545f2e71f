"""Models trained on records from all tenants, each evaluated on a date-based holdout set."""
