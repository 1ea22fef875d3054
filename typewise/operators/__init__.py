"""DataFrame -> DataFrame operators of the profiling pipeline."""
