"""Validation totals and data quality audits for the warehouse."""
