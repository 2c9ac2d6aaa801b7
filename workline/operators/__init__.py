"""Table-level operators shared by the jobs."""
