"""Snapshot-based change data capture: sync a staging table to the latest full snapshot by applying only changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nvl2, struct, when

from starmart.loads.loader import Loader
from starmart.operators.keys import key_bucket
from starmart.sources.schemas import SCHEMAS, validate_schema, schema_ddl
from starmart.storage.partitioned import AppendTable, PartitionedTable


class SnapshotLoader(Loader):
    """Maintains a staging copy of a source table whose first column is a unique integer key.

    `load(1, snapshot)` stores the baseline. Each later load compares its snapshot with the stored
    rows, writes the inserts, updates and deletes to a change table, and applies them, rewriting
    only the affected key buckets.
    """

    def __init__(self, spark: SparkSession, table: str, root: str | None = None):
        super().__init__(spark, root)
        self._table = table
        self._key = next(iter(SCHEMAS[table]))
        bucket = key_bucket(self._key)
        self._rows = PartitionedTable(
            spark, f"{self.root}/{table}", schema_ddl(table), "bucket", bucket
        )
        row_type = self._rows.columns.simpleString()
        change_schema = f"{self._key} bigint, change_type string, before {row_type}, after {row_type}"
        self._changes = AppendTable(
            spark, f"{self.root}/{table}_changes", change_schema
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop("bucket")

    def changes(self) -> DataFrame:
        """Return the changes from all loads, with `before` and `after` row images."""
        return self._changes.read()

    def outcome(self, last_load_no: int) -> DataFrame:
        """Return each key's change in the last load, including 'unchanged'; `after` is the stored row."""
        changes = self._changes.of_load(last_load_no).drop("after")
        return (
            self._images(self.read(), "after")
            .join(changes, self._key, "full")
            .select(
                self._key,
                coalesce("change_type", lit("unchanged")).alias("change_type"),
                nvl2("change_type", "before", "after").alias("before"),
                "after",
            )
        )

    def _apply(self, load_no: int, snapshot: DataFrame) -> None:
        validate_schema(snapshot, self._table)
        if load_no == 1:
            self._rows.replace(snapshot)
            return
        # A restart must not recompute the diff: some of the changes may already have been applied.
        self.journal.once(
            f"changes-{load_no}",
            lambda: self._changes.write_partition(load_no, self._compare(snapshot)),
        )
        changes = self._changes.of_load(load_no)
        upserts = changes.filter(col("change_type") != "delete").select("after.*")
        self._rows.apply_changes(load_no, changes.select(self._key), upserts)

    def _compare(self, snapshot: DataFrame) -> DataFrame:
        before, after = col("before"), col("after")
        change_type = (
            when(before.isNull(), "insert")
            .when(after.isNull(), "delete")
            .otherwise("update")
        )
        return (
            self._images(self.read(), "before")
            .join(self._images(snapshot, "after"), self._key, "full")
            .filter(~before.eqNullSafe(after))
            .withColumn("change_type", change_type)
        )

    def _images(self, df: DataFrame, image_col: str) -> DataFrame:
        return df.select(self._key, struct(*SCHEMAS[self._table]).alias(image_col))
