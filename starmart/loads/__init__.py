"""Incremental table loads and materialized tables derived from the star schema."""
