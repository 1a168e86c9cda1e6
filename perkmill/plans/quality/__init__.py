"""Data-quality checks that catch errors in the raw tables before they affect benefits."""
