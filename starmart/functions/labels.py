"""Expressions that convert codes and name parts to report labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Only a false flag maps to 'Retail'; a null flag maps to 'Online'.
CHANNEL_SQL = "if(NOT online_order_flag, 'Retail', 'Online')"


def sql_string_literal(value: str | None) -> str:
    """Return `value` as a Spark SQL string literal."""
    if value is None:
        return "CAST(NULL AS string)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_sql(column: str, labels: Mapping[str, str], default: str | None) -> str:
    """Build a SQL expression mapping codes to labels by exact match, with `default` for null or unmapped codes."""
    if not labels:
        return sql_string_literal(default)
    when_clauses = " ".join(
        f"WHEN {sql_string_literal(code)} THEN {sql_string_literal(label)}"
        for code, label in labels.items()
    )
    return f"CASE {column} {when_clauses} ELSE {sql_string_literal(default)} END"


def full_name_sql(skip_null_parts: bool = False) -> str:
    """Build a SQL expression that concatenates the first and last name with a space.

    The result is null if either part is null, unless `skip_null_parts` is set.
    """
    return (
        "concat_ws(' ', first_name, last_name)"
        if skip_null_parts
        else "concat(first_name, ' ', last_name)"
    )


def channel() -> Column:
    return expr(CHANNEL_SQL).alias("channel")
