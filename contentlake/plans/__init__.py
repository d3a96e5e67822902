"""Query plans of the three workloads: trending, news and corpus."""
