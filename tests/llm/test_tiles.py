import numpy as np
from pyspark.sql import functions as F

from starmart.llm import tiles
from tests.llm.support import sorted_rows, create_df

BLOCK_SCHEMA = "block bigint, core bigint, n_members bigint, content array<struct<node bigint, copies bigint>>"


def test_each_tile_is_counted_once_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rows = [
        (1, None, 2, [(10, 1), (11, 1)]),
        (2, 7, 2, [(20, 5), (21, 1)]),
        (3, None, 1, [(30, 1)]),
    ]
    block_pairs_df = create_df(
        session, [(1, 2), (2, 1), (3, 2)], "block bigint, other_block bigint"
    )

    def link_all(left, right):
        return left, right, np.ones((len(left), len(right)), bool)

    links_df = tiles.verify_block_pairs(
        session.createDataFrame(rows, BLOCK_SCHEMA), block_pairs_df, link_all
    )

    assert sorted_rows(links_df.groupBy("node").agg(F.sum("links"))) == sorted_rows(
        [(10, 7), (11, 7), (20, 3), (21, 3), (30, 6)]
    )
