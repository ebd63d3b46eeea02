"""DataFrame-to-DataFrame operators: joins, reports, quality checks, features, models."""
