"""DataFrame -> DataFrame steps used by the jobs."""
