"""DataFrame-in, DataFrame-out operators: errors, reports, metrics, models and tuning."""
