"""Access to the source tables by name."""

from collections.abc import Iterable, Mapping
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from starmart.session import run_concurrently
from starmart.sources.schemas import SCHEMAS, validate_schema
from starmart.storage.catalog import get_table_location
from starmart.storage.files import Location

Source = str | Mapping[str, DataFrame]
"""A directory with one `<table>.parquet` file or directory per table, or a mapping of table names to DataFrames."""


class CatalogTables(dict[str, DataFrame]):
    """Source DataFrames keyed by table name, along with the name of their catalog schema."""

    def __init__(self, schema: str, tables: Mapping[str, DataFrame]):
        super().__init__(tables)
        self.schema = schema


def load_catalog_tables(spark: SparkSession, schema: str) -> CatalogTables:
    """Return the source tables found in a catalog schema, for use as a `Source`."""
    existing_tables = [
        table for table in SCHEMAS if spark.catalog.tableExists(f"{schema}.{table}")
    ]
    return CatalogTables(
        schema, {table: spark.table(f"{schema}.{table}") for table in existing_tables}
    )


class Sources:
    """The tables of one `Source`, each validated against its declared schema on first access."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            path = self._path(table)
            df = self.spark.read.parquet(path) if path else self._source[table]
            validate_schema(df, table)
            self._tables[table] = df
        return self._tables[table]

    @property
    def headers(self) -> DataFrame:
        """Order headers, one row per order."""
        return self["sales_order_header"]

    @property
    def lines(self) -> DataFrame:
        """Order lines as received; rows with the same line id are exact duplicates."""
        return self["sales_order_detail"]

    def check(self, tables: Iterable[str]) -> None:
        """Load the given tables and validate their schemas concurrently."""
        run_concurrently(
            self.spark, [partial(self.__getitem__, table) for table in tables]
        )

    def signature(self, table: str) -> list[int] | None:
        """Return a fingerprint of the table's files for change detection, or None if it has no known files."""
        if isinstance(self._source, CatalogTables):
            # Partitions may be stored outside the table location, so include a checksum of the file paths.
            table_dir = get_table_location(self.spark, f"{self._source.schema}.{table}")
            files = self[table].inputFiles()
            paths_checksum = crc32("\n".join(sorted(files)).encode())
            return (
                [*Location(self.spark, table_dir).signature(), paths_checksum]
                if table_dir
                else None
            )
        path = self._path(table)
        return Location(self.spark, path).signature() if path else None

    def _path(self, table: str) -> str | None:
        return (
            None
            if isinstance(self._source, Mapping)
            else f"{self._source}/{table}.parquet"
        )
