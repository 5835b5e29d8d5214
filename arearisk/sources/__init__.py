"""Readers and writers for tables, raw CSV and boundary files, and exports."""
