"""Declared schemas and column rules, table reads, output folders and write commits."""
