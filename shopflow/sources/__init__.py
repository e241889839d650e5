"""Readers and writers for the shop tables, feed files and JSON exchange."""
