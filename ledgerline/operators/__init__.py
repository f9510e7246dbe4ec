"""Relational operators: staging, business-rule models, marts and data-quality tests."""
