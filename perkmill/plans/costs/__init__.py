"""Benefit costs: the two cost models, their data quality checks, and policy scenario analysis."""
