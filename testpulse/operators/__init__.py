"""Filters, joins, aggregates and ordered-run summaries that the reports are built from."""
