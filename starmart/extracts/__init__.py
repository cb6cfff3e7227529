"""Small standalone extracts that each apply one mart transformation to the source tables.

They answer simple queries without a full mart and serve as usage examples for each component. The
`_SQL` constant after each extract is the equivalent DuckDB query (see `starmart.crosscheck`).
"""
