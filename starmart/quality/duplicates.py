"""Detection of possible duplicate person records by fuzzy name matching."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    nth_value,
    sequence,
    sha2,
    stack,
    substr,
    trim,
    when,
)

from starmart.operators.joins import lookup_join_by_keys
from starmart.sources.tables import Source, Sources
from starmart.storage.scratch import materialize


def duplicate_person_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find people who share a last name with someone whose first name is within edit distance 1.

    Names are trimmed and lowercased; an edit inserts, deletes or substitutes one code point.
    Returns the match count, the exact match count and the smallest matching id, preferring exact
    matches. Matches are counted between distinct names to avoid comparing people pairwise.
    """
    people = (
        Sources(spark, source)["person"]
        .select(
            col("business_entity_id").alias("id"),
            lower(trim("first_name")).alias("first"),
            _hash_if_long(lower(trim("last_name"))).alias("last"),
        )
        .filter((col("first") != "") & (col("last") != ""))
    )
    # Identify each distinct name by the smallest person id with that name.
    names = materialize(
        people.groupBy("last", "first").agg(
            F.min("id").alias("name_id"), count("*").alias("bearers")
        )
    )
    people_with_name_ids = lookup_join_by_keys(people, names, ["last", "first"])

    person_id, name_id = col("id"), col("name_id")
    exact_duplicates = people_with_name_ids.filter(person_id != name_id).select(
        name_id, person_id.alias("second_id")
    )
    matches = materialize(
        _find_similar_names(names)
        .unionByName(exact_duplicates, allowMissingColumns=True)
        .groupBy(name_id)
        .agg(
            coalesce(F.sum("near_cnt"), lit(0)).alias("near_cnt"),
            F.min("near_id").alias("near_id"),
            F.min("second_id").alias("second_id"),
        )
    )
    exact_cnt = col("bearers") - 1
    best_match = when(person_id != name_id, name_id).otherwise(
        coalesce("second_id", "near_id")
    )
    return people_with_name_ids.join(matches, "name_id").select(
        person_id.alias("business_entity_id"),
        (exact_cnt + col("near_cnt")).alias("match_cnt"),
        exact_cnt.alias("exact_cnt"),
        best_match.alias("best_match_id"),
    )


def _find_similar_names(names: DataFrame) -> DataFrame:
    """Return (`name_id`, `near_cnt`, `near_id`) rows that cover each name at edit distance 1 exactly once.

    Each first name is expanded into its deletion variants, one per code point. Two names differ by
    a substitution if they share a variant at the same position, and by an insertion if a variant
    of one equals the other.
    """
    first_name = col("first")
    position = col("position")
    deletion_variant = concat(
        left(first_name, position - 1), substr(first_name, position + 1)
    )
    # Deleting any character of a run such as "nn" produces the same variant.
    starts_run = (position == 1) | (
        substr(first_name, position, lit(1)) != substr(first_name, position - 1, lit(1))
    )
    deletions = names.withColumn(
        "position", explode(sequence(lit(1), length(first_name)))
    ).select(
        "last",
        _hash_if_long(deletion_variant).alias("rest"),
        position,
        starts_run.alias("starts_run"),
        "name_id",
        "bearers",
    )

    # Names in a window partition differ in one code point, so the alphabet bounds the partition size.
    deletion_window = (
        Window.partitionBy("last", "rest", "position")
        .orderBy("name_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    lowest_id, second_lowest_id = (
        nth_value("name_id", n).over(deletion_window) for n in (1, 2)
    )
    substitution_matches = deletions.select(
        "name_id",
        (F.sum("bearers").over(deletion_window) - col("bearers")).alias("near_cnt"),
        when(col("name_id") == lowest_id, second_lowest_id)
        .otherwise(lowest_id)
        .alias("near_id"),
    ).filter(col("near_cnt") > 0)

    shorter_names = names.select(
        "last", _hash_if_long(first_name), "name_id", "bearers"
    ).toDF("last", "rest", "short_id", "short_cnt")
    symmetric_pairs = stack(
        lit(2), "name_id", "short_cnt", "short_id", "short_id", "bearers", "name_id"
    )
    insertion_matches = (
        deletions.filter("starts_run")
        .join(shorter_names, ["last", "rest"])
        .select(symmetric_pairs)
    )
    return substitution_matches.union(insertion_matches)


def _hash_if_long(text: Column) -> Column:
    """Replace long text with its SHA-256 hash, so a very long name isn't shuffled once per character."""
    return when(length(text) < 64, text).otherwise(sha2(text, 256))
