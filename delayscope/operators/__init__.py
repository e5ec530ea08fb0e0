"""DataFrame -> DataFrame building blocks for profiling, features, models and monitoring."""
