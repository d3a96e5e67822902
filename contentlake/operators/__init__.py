"""Reusable DataFrame operators: ranking, bounded lookups, statistics, HTML metadata."""
