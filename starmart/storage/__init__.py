"""Storage layer: catalog tables and views, partitioned tables and scratch directories."""
