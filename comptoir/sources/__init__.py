"""Inputs: the raw sales-file feed and CSV files on storage."""
