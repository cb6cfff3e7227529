"""Buying groups: customer accounts that are linked through shared persons and stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from starmart.operators.components import connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def customer_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Label each account with the smallest account id and the size of its transitively linked group.

    Two stores can only be linked through a person with accounts at both. Connected components therefore
    runs on just these few store-to-store edges, and all other accounts look up the component of their
    associated store.
    """
    accounts = Sources(spark, source)["sales_customer"].select(
        "customer_id", "person_id", "store_id"
    )
    home_stores = materialize(
        accounts.dropna().groupBy("person_id").agg(F.min("store_id").alias("home"))
    )
    with_nodes = materialize(
        lookup_join(accounts, home_stores, "person_id", "left").withColumn(
            "node", coalesce("store_id", "home")
        )
    )
    with_components = lookup_join(
        with_nodes,
        connected_components(with_nodes.select("store_id", "home")),
        "node",
        "left",
    )

    # Store, person and account ids may collide, so the group key also includes the id type.
    id_type = when(col("node").isNotNull(), "store").when(
        col("person_id").isNotNull(), "person"
    )
    with_group_keys = materialize(
        with_components.select(
            "customer_id",
            id_type.otherwise("account").alias("kind"),
            coalesce("component", "node", "person_id", "customer_id").alias("id"),
        )
    )
    groups = materialize(
        with_group_keys.groupBy("kind", "id").agg(
            F.min("customer_id").alias("group_id"), count("*").alias("group_size")
        )
    )
    return with_group_keys.join(groups, ["kind", "id"]).select(
        "customer_id", "group_id", "group_size"
    )
