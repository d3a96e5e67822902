"""Continuous and incremental jobs: streams of landed files and batch merges."""
