"""Jobs that run folders of SQL checks and report on their results."""
