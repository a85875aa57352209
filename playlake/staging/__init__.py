"""Batch loads from the lake and CSV files into staging, and table maintenance."""
