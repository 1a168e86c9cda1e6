"""Structured Streaming jobs that keep benefits current between monthly runs."""
