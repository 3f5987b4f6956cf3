"""Streamed count tables and the current-version table, kept up to date from arriving logs."""
