"""Run loaders as Structured Streaming queries."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from starmart.loads.loader import Loader
from starmart.session import run_concurrently
from starmart.sources.arrivals import HISTORY_LOADS, LoadWindow
from starmart.sources.schemas import schema_ddl
from starmart.sources.tables import Sources
from starmart.storage.files import Location


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `landing_dir` and its subdirectories, using the declared schema of `table`."""
    Location(spark, landing_dir).make_folder()
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema_ddl(table)).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def start_loader_stream(
    loader: Loader, *streams: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies each micro-batch of `streams` as one load, with one input per stream.

    With a trigger `interval` such as "1 minute" the query runs until stopped; otherwise it
    processes all available data and terminates. The checkpoint is stored under the loader's root,
    so a later call resumes from it. Each batch is assigned the next load number and reuses it on
    retry, so it is applied exactly once and a stream can continue from earlier scheduled loads.
    """
    # Spark can't prune columns inside foreachBatch, so drop the unused ones from the stream.
    input_columns = [
        [name for name in stream.columns if name in (loader.reads or stream.columns)]
        for stream in streams
    ]
    tagged_streams = [
        stream.select(*input_columns[index], lit(index).alias("_input"))
        for index, stream in enumerate(streams)
    ]
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_streams
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        inputs = [
            batch_df.filter(col("_input") == index).select(*columns)
            for index, columns in enumerate(input_columns)
        ]
        loader.load(
            loader.journal.once(f"batch-{batch_id}", loader.next_load_no), *inputs
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = combined_stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{loader.root}/_checkpoint").start()


def replay_history(
    loader: Loader,
    sources: Sources,
    *tables: str,
    loads: Sequence[LoadWindow] = HISTORY_LOADS,
) -> DataFrame:
    """Stream the history of source tables into a loader, and return its table.

    Rows are written to `<root>/landing/<table>` one load at a time; a rerun skips loads that have
    already landed. The stream stops after each load and resumes from its checkpoint for the next.
    `start_loader_stream` can then continue with live data arriving in the same directories.
    """
    spark = loader.spark
    landing_dirs = {table: f"{loader.root}/landing/{table}" for table in tables}
    streams = [
        read_file_stream(spark, landing_dir, table)
        for table, landing_dir in landing_dirs.items()
    ]

    def write_to_landing(table: str, load: LoadWindow) -> None:
        writer = load.new_rows(sources[table]).write.mode("overwrite")
        path = f"{landing_dirs[table]}/load-{load.number}"
        loader.journal.once(
            f"landed-{table}-{load.number}", partial(writer.parquet, path)
        )

    for load in loads:
        run_concurrently(
            spark, [partial(write_to_landing, table, load) for table in tables]
        )
        start_loader_stream(loader, *streams).awaitTermination()
    return loader.read()
