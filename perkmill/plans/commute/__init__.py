"""Commute claim audits: mode labels, decision reasons and actual distances."""
