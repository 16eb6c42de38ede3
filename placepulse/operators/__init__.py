"""DataFrame-to-DataFrame operators: staging, metrics, marts, checks, reports and their relatives."""
