"""tallyframe: composable Spark DataFrame jobs for text, sequence, catalogue,
graph, matrix and event-log statistics.

Every operator takes DataFrames (and column names or parameters) and returns
a lazy DataFrame, so Catalyst plans the whole job: filters and projections
reach the Parquet scan, aggregations combine map-side, and nothing is
collected to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
