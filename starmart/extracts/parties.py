"""Account, person and store extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starmart.functions.labels import full_name_sql
from starmart.operators.joins import lookup_join
from starmart.operators.keys import with_unknown_member
from starmart.plans import dimensions
from starmart.plans.variants import ALT, MAIN, Variant
from starmart.sources.tables import Source, Sources


def person_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each person's full name, or null if the first or last name is null."""
    return Sources(spark, source)["person"].select(
        "business_entity_id", expr(full_name_sql()).alias("name")
    )


PERSON_NAMES_SQL = (
    "SELECT business_entity_id, first_name || ' ' || last_name AS name FROM person"
)


def person_display_names(spark: SparkSession, source: Source) -> DataFrame:
    """Build each person's display name from the non-null name parts."""
    display_name = expr(full_name_sql(skip_null_parts=True))
    return Sources(spark, source)["person"].select(
        "business_entity_id", display_name.alias("name")
    )


PERSON_DISPLAY_NAMES_SQL = "SELECT business_entity_id, concat_ws(' ', first_name, last_name) AS name FROM person"


def party_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of all persons and stores."""
    stores = Sources(spark, source)["store"].select(
        "business_entity_id", "name", lit("store").alias("kind")
    )
    return (
        person_names(spark, source)
        .withColumn("kind", lit("person"))
        .unionByName(stores)
    )


PARTY_DIRECTORY_SQL = f"""
    SELECT *, 'person' AS kind FROM ({PERSON_NAMES_SQL})
    UNION ALL SELECT business_entity_id, name, 'store' FROM store
"""


def sales_force(spark: SparkSession, source: Source) -> DataFrame:
    """Return the salespeople who have a matching person record."""
    return dimensions.get_known_sales_people(Sources(spark, source))


SALES_FORCE_SQL = """
    SELECT business_entity_id AS sales_person_id, first_name || ' ' || last_name AS sales_person, person_type
    FROM person SEMI JOIN sales_person USING (business_entity_id)
"""


def account_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Left join accounts to persons and stores to add the last name and store name."""
    sources = Sources(spark, source)
    persons = (
        sources["person"]
        .select("business_entity_id", "last_name")
        .toDF("person_id", "last_name")
    )
    stores = (
        sources["store"]
        .select("business_entity_id", "name")
        .toDF("store_id", "store_name")
    )
    accounts = lookup_join(sources["sales_customer"], persons, "person_id", "left")
    accounts = lookup_join(
        accounts, stores, "store_id", "left", keys_from=sources["sales_customer"]
    )
    return accounts.select("customer_id", "last_name", "store_name")


ACCOUNT_CONTACTS_SQL = """
    SELECT customer_id, last_name, store.name AS store_name
    FROM sales_customer
    LEFT JOIN person ON person_id = person.business_entity_id
    LEFT JOIN store ON store_id = store.business_entity_id
"""


def account_person_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each account's `person_id` is null or references a missing person record."""
    sources = Sources(spark, source)
    persons = sources["person"].select(
        col("business_entity_id").alias("person_id"), "business_entity_id"
    )
    accounts = lookup_join(sources["sales_customer"], persons, "person_id", "left")
    return accounts.select(
        "customer_id",
        col("person_id").isNull().alias("no_person"),
        (col("person_id").isNotNull() & col("business_entity_id").isNull()).alias(
            "unknown_person"
        ),
    )


ACCOUNT_PERSON_GAPS_SQL = """
    SELECT customer_id, person_id IS NULL AS no_person,
           person_id IS NOT NULL AND person_id NOT IN (SELECT business_entity_id FROM person) AS unknown_person
    FROM sales_customer
"""


def account_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's sold-to party: the store if its name is not null, otherwise the person."""
    return dimensions.get_sold_to_parties(Sources(spark, source))


ACCOUNT_OWNERS_SQL = """
    SELECT customer_id, (name IS NOT NULL)::INT AS store_flag, if(name IS NULL, person_id, store_id) AS sold_to_id
    FROM sales_customer LEFT JOIN store ON store_id = business_entity_id
"""


def accounts_with_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Return all accounts plus an unknown member for facts with no matching customer."""
    return with_unknown_member(Sources(spark, source)["sales_customer"], "customer_id")


ACCOUNTS_WITH_UNKNOWN_SQL = (
    "SELECT * FROM sales_customer UNION ALL BY NAME SELECT -99 AS customer_id"
)


def account_countries(
    spark: SparkSession, source: Source, variant: Variant = MAIN
) -> DataFrame:
    """Return the country of each account with a matching territory; unmapped codes default to 'Error'."""
    sources = Sources(spark, source)
    accounts = lookup_join(
        sources["sales_customer"],
        dimensions.build_territory_dim(sources, variant),
        "territory_id",
    )
    return accounts.select("customer_id", "sales_country")


ACCOUNT_COUNTRIES_SQL = """
    SELECT customer_id,
           coalesce(MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                         'GB': 'Great Britain'}[country_region_code], 'Error') AS sales_country
    FROM sales_customer JOIN sales_territory USING (territory_id)
"""


def account_countries_alt(spark: SparkSession, source: Source) -> DataFrame:
    """Run `account_countries` with the `ALT` variant, which returns null for unmapped codes."""
    return account_countries(spark, source, ALT)


ACCOUNT_COUNTRIES_ALT_SQL = """
    SELECT customer_id,
           MAP {'US': 'United States', 'CA': 'Canada', 'FR': 'France', 'DE': 'Germany', 'AU': 'Australia',
                'GB': 'United Kindom'}[country_region_code] AS sales_country
    FROM sales_customer JOIN sales_territory USING (territory_id)
"""
