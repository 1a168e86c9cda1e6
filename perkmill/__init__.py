"""Spark jobs for eligibility, cost calculation and auditing of two employee benefits.

The commute bonus is a percentage of gross salary for employees who walk or cycle to work. Wellness
days are extra days off for employees who log enough sports activities.
"""

from perkmill.policy import CommuteCap, Policy

__all__ = ["CommuteCap", "Policy"]
