"""Individual steps of the payroll and cost jobs, run in isolation against a data directory.

Use these to debug an unexpected result by inspecting how a single step transforms the raw rows.
"""
