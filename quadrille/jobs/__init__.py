"""End-to-end batch jobs that read input paths and persist their results."""
