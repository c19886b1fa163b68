"""DataFrame transformations, aggregations and estimators."""
