"""Readers: the raw workbook tables, workbook files and landing-root listings."""
