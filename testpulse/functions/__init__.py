"""Column expressions shared by the reports (URIs, step names, rounding, buckets, display words)."""
