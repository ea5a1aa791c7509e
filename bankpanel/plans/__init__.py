"""Published datasets and the jobs that build them from stored tables."""
