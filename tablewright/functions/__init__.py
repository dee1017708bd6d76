"""Column expressions and naming helpers shared by all jobs."""
