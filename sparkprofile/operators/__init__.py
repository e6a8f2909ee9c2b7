"""DataFrame-to-DataFrame profiling operators."""
