"""Scheduled jobs: run a workload end to end and write its tables and exports.

Each step writes its result and the next step reads what was written, which cuts the
lineage (a lost executor recomputes from the last written table, not from the landed
files) and lets every report reuse one materialised input.
"""
