"""A mart's tables and views in the Spark catalog."""

import json
import re
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.labels import sql_string_literal
from starmart.storage.files import Location
from starmart.storage.scratch import new_scratch_path
from starmart.storage.views import bind_placeholders

BucketSpec = tuple[str, int]
"""The column by which a table is bucketed and sorted, and the number of buckets."""


class NameInUseError(ValueError):
    """A table with the same qualified name is already registered at a different location."""


def get_table_location(spark: SparkSession, name: str) -> str | None:
    """Return the storage location of a catalog table, or None for a view."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
    ).get("location")


class Mart:
    """A target data mart: Parquet tables under `root` and one catalog schema per layer.

    Objects are addressed as "layer.object". In a mart called `sales`, "stg.person" is the table
    `sales_stg.person`, stored in `<root>/stg/person`. Views are ordinary catalog views, so every
    client of the same metastore can query them. Layers are created on first write.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        """`root` defaults to a new path in the session's checkpoint directory, and `name` to a unique name."""
        self.spark = spark
        # The catalog would resolve a relative path against its own warehouse directory.
        self.root = Location(spark, root or new_scratch_path(spark, "mart")).absolute()
        self.name = name or f"mart_{uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z]\w*", self.name, re.ASCII):
            raise ValueError(
                f"a mart's name must be a plain identifier, not {self.name!r}"
            )
        self._layers: set[str] = set()
        self._layer_lock = Lock()

    def qualified(self, name: str) -> str:
        """Return the qualified catalog name of "layer.object"."""
        return f"{self.name}_{name}"

    def path(self, name: str) -> str:
        """Return the directory of a layer or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Create or overwrite the table with `df`."""
        self._create_layer(table)
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", self.path(table))
        )
        if bucket_spec:
            bucket_col, num_buckets = bucket_spec
            writer = writer.bucketBy(num_buckets, bucket_col).sortBy(bucket_col)
        writer.saveAsTable(self.qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append `df` to an existing table, matching columns by position."""
        df.write.insertInto(self.qualified(table))

    def retire(self, table: str) -> None:
        """Truncate an obsolete table and drop it from the catalog, if its directory exists."""
        if Location(self.spark, self.path(table)).exists():
            self.replace(table, self.spark.range(0))
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def attach(self, table: str, bucket_spec: BucketSpec | None = None) -> None:
        """Register a table written by another application in this session's catalog."""
        self._create_layer(table)
        table_ddl = "USING parquet"
        if bucket_spec:
            bucket_col, num_buckets = bucket_spec
            columns_ddl = self.spark.read.parquet(self.path(table)).schema.toDDL()
            table_ddl = f"({columns_ddl}) USING parquet CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {num_buckets} BUCKETS"
        name = self.qualified(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {table_ddl} LOCATION {sql_string_literal(self.path(table))}"
        )
        registered_path = get_table_location(self.spark, name)
        if (
            Location(self.spark, registered_path).uri()
            != Location(self.spark, self.path(table)).uri()
        ):
            raise NameInUseError(
                f"{name} is already stored in {registered_path}; choose another name for this mart"
            )

    def publish(self, view: str, view_sql: str) -> None:
        """Create or replace a view over this mart's own objects (see `starmart.storage.views`)."""
        self._create_layer(view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {bind_placeholders(view_sql, self.qualified)}"
        )

    def withdraw(self, view: str) -> None:
        self._create_layer(view)
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(view)}")

    def _create_layer(self, name: str) -> None:
        layer = name.partition(".")[0]
        with self._layer_lock:
            if layer not in self._layers:
                location = sql_string_literal(self.path(layer))
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {self.qualified(layer)} LOCATION {location}"
                )
                self._layers.add(layer)
