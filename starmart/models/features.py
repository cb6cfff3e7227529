"""Regression on categorical features of any cardinality."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, lit

# The maximum size of a Spark vector.
_MAX_VOCAB_SIZE = 2**31 - 1


def factor_tokens(**factors: Column) -> Column:
    """Return an array with one "factor=value" token per factor; null is treated as its own category."""
    return array(
        *(
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in factors.items()
        )
    )


def build_additive_pipeline(*numeric_cols: str, penalty: float) -> Pipeline:
    """Build a ridge regression of `label`, weighted by `weight`, on multi-hot encoded `tokens` and `numeric_cols`.

    Every token seen in training gets a coefficient: the features are sparse and the solver is iterative,
    so the cost is linear in the number of tokens. Unseen tokens are ignored.
    """
    return Pipeline(
        stages=[
            CountVectorizer(
                inputCol="tokens",
                outputCol="indicators",
                vocabSize=_MAX_VOCAB_SIZE,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["indicators", *numeric_cols], outputCol="features"
            ),
            LinearRegression(
                weightCol="weight",
                regParam=penalty,
                solver="l-bfgs",
                maxIter=500,
                tol=1e-7,
            ),
        ]
    )
