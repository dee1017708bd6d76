"""Jobs that load, merge and audit the students table."""
