"""Approximate aggregations, record linkage, clustering and statistical models for case notifications."""
