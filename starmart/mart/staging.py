"""The staging layer: full snapshots of the source tables, overwritten on every load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.plans import dimensions
from starmart.session import run_concurrently
from starmart.sources.csv_extracts import RAW_RECORD, read_extract
from starmart.sources.schemas import SCHEMAS, validate_schema
from starmart.sources.tables import Sources
from starmart.storage.catalog import Mart
from starmart.storage.scratch import materialize

# These tables contain large XML documents, so only their declared columns are staged.
WIDE_TABLES = ("person", "store")


def snapshot(table: str, df: DataFrame) -> DataFrame:
    """Validate a source table's schema and select the columns to stage."""
    validate_schema(df, table)
    return df.select(*SCHEMAS[table]) if table in WIDE_TABLES else df


def get_source_tables(table: str) -> list[str]:
    """Return the source tables that a staging table is loaded from."""
    derived_table_sources = {
        "sales_person": ["sales_person", "person"],
        "channel": ["sales_order_header"],
    }
    return derived_table_sources.get(table, [table])


def build_staging_table(table: str, sources: Sources) -> DataFrame:
    """Build a staging table. `sales_person` and `channel` are transformed on load; the rest are copies."""
    if table == "sales_person":
        return dimensions.build_sales_person_dim(sources)
    if table == "channel":
        return dimensions.build_channel_dim(sources)
    return snapshot(table, sources[table])


def stage(mart: Mart, table: str, df: DataFrame) -> None:
    """Overwrite the staged copy of a source table. Nothing is written if schema validation fails.

    Downstream tables are not rebuilt; use `refresh` instead if published views depend on the table.
    """
    mart.replace(f"stg.{table}", snapshot(table, df))


def stage_csv(mart: Mart, table: str, folder: str) -> DataFrame:
    """Overwrite `stg.<table>` with the valid records of a CSV extract, and quarantine the rest.

    Malformed records overwrite `stg.<table>_quarantine`, along with their raw text. Returns the union
    of both tables, with a `status` of 'staged' or 'quarantined'.
    """
    # Parsing once, up front, also makes an invalid header fail before anything is overwritten.
    records = materialize(read_extract(mart.spark, folder, table))
    staging_table = f"stg.{table}"
    quarantine_table = f"stg.{table}_quarantine"
    is_valid = col(RAW_RECORD).isNull()
    run_concurrently(
        mart.spark,
        [
            partial(
                mart.replace, staging_table, records.filter(is_valid).drop(RAW_RECORD)
            ),
            partial(mart.replace, quarantine_table, records.filter(~is_valid)),
        ],
    )
    quarantined = (
        mart.read(quarantine_table)
        .drop(RAW_RECORD)
        .withColumn("status", lit("quarantined"))
    )
    return (
        mart.read(staging_table)
        .withColumn("status", lit("staged"))
        .unionByName(quarantined)
    )
