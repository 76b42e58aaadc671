"""Readers for tables and export files, and idempotent writers for results."""
