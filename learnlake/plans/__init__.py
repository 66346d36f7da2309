"""Multi-step jobs that read tables, run several operators and publish results."""
