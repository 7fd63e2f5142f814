"""Readers for the shop's tables and CSV exports, and writers for job outputs."""
