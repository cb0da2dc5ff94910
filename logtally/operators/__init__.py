"""Reusable DataFrame operators: filters, aggregates, joins, ranking, sketches."""
