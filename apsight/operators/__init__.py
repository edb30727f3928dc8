"""DataFrame-to-DataFrame operators: joins, aggregates, features, encoding and models."""
