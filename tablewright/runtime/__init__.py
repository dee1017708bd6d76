"""Spark runtime utilities for all jobs: sessions, size checks, file operations and shared scratch storage."""
