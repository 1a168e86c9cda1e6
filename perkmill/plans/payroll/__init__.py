"""Payroll: benefit eligibility, adjusted salaries, and the runs that publish them."""
