"""Wellness day reports: employee progress, entitlements and eligibility analysis."""
