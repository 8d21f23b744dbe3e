"""DataFrame-to-DataFrame operators: customers, reports, features, scores, value, metrics, sampling, models."""
