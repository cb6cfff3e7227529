"""View definitions: Spark SQL with `@layer.object` placeholders for mart objects.

Catalog views can only be created from SQL text. Leaving the inputs as placeholders lets the same
definition be published in any mart, or be evaluated directly against the source tables.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PLACEHOLDER = re.compile(r"@((?:stg|dim|vw|work)\.\w+)")


def inputs(view_sql: str) -> list[str]:
    """Return the distinct "layer.object" names referenced by a view definition."""
    return list(dict.fromkeys(_PLACEHOLDER.findall(view_sql)))


def bind_placeholders(view_sql: str, resolve: Callable[[str], str]) -> str:
    """Replace each placeholder with the result of calling `resolve` on its "layer.object" name."""
    return _PLACEHOLDER.sub(lambda match: resolve(match[1]), view_sql)


def evaluate_view(
    spark: SparkSession, view_sql: str, resolve: Callable[[str], DataFrame]
) -> DataFrame:
    """Evaluate a view definition against the DataFrames returned by `resolve`, without publishing it."""
    template = bind_placeholders(
        view_sql.replace("{", "{{").replace("}", "}}"),
        lambda name: f"{{{name.replace('.', '_')}}}",
    )
    return spark.sql(
        template, **{name.replace(".", "_"): resolve(name) for name in inputs(view_sql)}
    )
