"""DataFrame operators: joins, ordering, profiling, preparation, metrics, models."""
