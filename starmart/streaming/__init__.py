"""Incremental table updates from streams of order headers and lines.

Rows can arrive months late and none may be dropped, so a watermark could never evict state.
The streaming queries are therefore stateless: each micro-batch is one load of a
`starmart.loads.loader.Loader`, which stores its state in Parquet tables. This also preserves
adaptive query execution (AQE) and its skew handling, which Spark disables in stateful queries.
"""
