"""Read and write CSV extracts in a dialect that round-trips every value losslessly.

Files are UTF-8 with a header row and LF line endings. Quotes are escaped by doubling, so a
backslash is a literal character. Null is an empty field and an empty string is a pair of quotes;
neither uses a sentinel value.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import schema_ddl

RAW_RECORD = "raw_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_extract(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files to a new directory."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read extract files using the declared schema of `table`.

    In a malformed record, unparseable fields become null, other fields are kept and the raw text is
    stored in `RAW_RECORD`. A header that doesn't match the schema fails the job. Values may span
    lines, so each file is read by a single task: split large extracts into multiple files.
    """
    return (
        spark.read.schema(f"{schema_ddl(table)}, {RAW_RECORD} string")
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            columnNameOfCorruptRecord=RAW_RECORD,
        )
        # Spark reads even quoted strings equal to `nullValue` as null, so it must not occur in the data.
        .option("nullValue", uuid4().hex)
        .csv(path)
    )
