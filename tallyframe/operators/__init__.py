"""Reusable DataFrame operators: text statistics, k-mers, film and catalogue
typing, graph degrees, matrix products, ordered event logs, bounded-memory
sketches and the sentiment model."""
