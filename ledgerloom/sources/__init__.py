"""Readers and writers: source tables, header CSV files, landing CSV text, and the
bronze/silver/gold warehouse layers."""
