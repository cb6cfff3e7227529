"""Plain Parquet tables that are updated incrementally by partition.

Each table has a single writer. All writes are idempotent, so they are safe to retry after a crash.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from starmart.storage.files import Location
from starmart.storage.journal import Journal
from starmart.storage.scratch import materialize, release_materialized


class _PartitionedTableBase:
    """A table with a declared schema, partitioned by an integer column."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self.spark = spark
        self.path = path
        self.partition = partition_col
        self.columns = StructType.fromDDL(schema)
        Location(spark, path).make_folder()

    def read(self) -> DataFrame:
        """Read the declared columns and the partition column. The result is empty before the first write."""
        schema = StructType(list(self.columns)).add(self.partition, "integer")
        return self.spark.read.schema(schema).parquet(self.path)

    def write_partition(self, partition: int, df: DataFrame) -> None:
        """Overwrite a single partition with `df`."""
        df.to(self.columns).write.mode("overwrite").parquet(self._folder(partition))

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition}={partition}"


class AppendTable(_PartitionedTableBase):
    """An append-only table with one partition per load; a load never modifies another load's files."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, "load_no")

    def of_load(self, load_no: int) -> DataFrame:
        """Read one load's partition without listing the files of other partitions."""
        return self.spark.read.schema(self.columns).parquet(self._folder(load_no))

    def before_load(self, load_no: int) -> DataFrame:
        """Read the rows of earlier loads, ignoring any output from a failed attempt of this load."""
        return self.read().filter(col("load_no") < load_no).drop("load_no")


class PartitionedTable(_PartitionedTableBase):
    """A table partitioned by the expression `rule`, such as the month of a date.

    The expression must have low cardinality (months, buckets), since partition values are
    collected to the driver.

    An update that depends on existing rows first stages the new contents of the affected
    partitions in `<path>_work`. A restart rewrites the partitions from the staged data instead of
    recomputing them from a partially updated table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        rule: Column,
    ):
        super().__init__(spark, path, schema, partition_col)
        self._rule = rule.cast("int")
        self._work = f"{path}_work"
        self._journal = Journal(spark, f"{self._work}/journal")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._overwrite(df, "static")

    def replace_partitions(self, partitions: Collection[int], df: DataFrame) -> None:
        """Overwrite `partitions` with the matching rows of `df`, leaving other partitions unchanged."""
        old_files = {
            partition: Location(self.spark, self._folder(partition)).first_entry()
            for partition in partitions
        }
        self._overwrite(df.filter(self._rule.isin(*partitions)), "dynamic")
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale files explicitly.
        for partition, old_file in old_files.items():
            if old_file and Location(self.spark, old_file).exists():
                self.write_partition(partition, df.limit(0))

    def apply_changes(
        self, load_no: int, changed_keys: DataFrame, new_rows: DataFrame
    ) -> None:
        """Delete the rows matching `changed_keys`, then insert `new_rows`, whose keys must be in `changed_keys`."""

        def stage_changes() -> list[int]:
            affected_partitions = self._partitions_of(changed_keys)
            unchanged_rows = self._rows_in(affected_partitions).join(
                changed_keys, changed_keys.columns, "anti"
            )
            self._keep(unchanged_rows.unionByName(new_rows))
            return affected_partitions

        affected_partitions = self._journal.once(f"load-{load_no}", stage_changes)
        self.replace_partitions(affected_partitions, self._kept())

    def _keep(self, df: DataFrame) -> None:
        df.to(self.columns).write.mode("overwrite").parquet(f"{self._work}/rows")

    def _kept(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(f"{self._work}/rows")

    def _rows_in(self, partitions: Collection[int]) -> DataFrame:
        return (
            self.read()
            .filter(col(self.partition).isin(*partitions))
            .drop(self.partition)
        )

    def _partitions_of(self, df: DataFrame) -> list[int]:
        return sorted(
            partition for (partition,) in df.select(self._rule).distinct().collect()
        )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        partitioned_df = df.to(self.columns).withColumn(self.partition, self._rule)
        writer = partitioned_df.hint("rebalance", self.partition).write.partitionBy(
            self.partition
        )
        writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(
            self.path
        )


class UpsertTable(PartitionedTable):
    """A table maintained by upserting sequential loads, numbered from 1.

    `merge_fn` reduces the union of existing rows and changes, which share a schema, to the merged
    rows. Upserts are copy-on-write, so any Parquet reader sees all changes once a load completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        rule: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, partition_col, rule)
        self._combine = merge_fn

    def current(self) -> DataFrame:
        """Read the table as of the latest load, without the partition column."""
        return self.read().drop(self.partition)

    def merge(self, load_no: int, changes: DataFrame) -> None:
        """Upsert one load, rewriting only the affected partitions."""
        if self._journal.once(
            f"load-{load_no}", lambda: self._prepare(load_no, changes)
        ):
            self._overwrite(self._kept(), "dynamic")

    def _prepare(self, load_no: int, changes: DataFrame) -> list[int]:
        """Stage the merged rows and return the partitions left to overwrite. The first load is written directly."""
        if load_no == 1:
            self.replace(self._combine(changes))
            return []
        changes = materialize(changes.to(self.columns))
        affected_partitions = self._partitions_of(changes)
        self._keep(
            self._combine(self._rows_in(affected_partitions).unionByName(changes))
        )
        release_materialized(changes)
        return affected_partitions
