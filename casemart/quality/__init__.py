"""Audits and data quality checks. They report findings and never fail a job on their own."""
