"""Data quality audits of the source tables and of the rows dropped or changed when building the mart."""
