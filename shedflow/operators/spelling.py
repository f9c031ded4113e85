"""Fuzzy-match misspelt test names against the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql
from shedflow.functions.text import cleaned, strip_parentheses
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

MAX_EDIT_DISTANCE = 2


def fuzzy_match_unknown_names(
    tests: DataFrame, catalog: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return ordered test names missing from the catalog, each with its closest match within ``max_distance`` edits.

    Uses symmetric deletion: two names within that edit distance share a variant formed by deleting at most that
    many characters from each. Joining on those variants finds every such pair without a cross join.
    """
    known_names = materialize_to_parquet(
        catalog.selectExpr("explode(tests) AS test")
        .selectExpr(f"{cleaned(strip_parentheses('test'))} AS known_name")
        .where("known_name != ''")
        .distinct()
    )
    unknown_names = (
        tests.groupBy("test_name")
        .agg(expr("count(*) AS uses"))
        .join(
            known_names.selectExpr("known_name AS test_name"), "test_name", "left_anti"
        )
        .withColumn(
            "longest", known_names.selectExpr("max(length(lower(known_name)))").scalar()
        )
    )
    suggestions = known_names.groupBy(expr("lower(known_name) AS known_lower")).agg(
        expr("min(known_name) AS suggestion")
    )
    within_length_limit = f"length(lower(test_name)) <= longest + {max_distance}"
    candidates = lookup_join(
        hash_deletion_variants(
            unknown_names, "lower(test_name)", max_distance, within_length_limit
        ),
        hash_deletion_variants(suggestions, "known_lower", max_distance),
        "shortening",
        "left",
    )
    return (
        candidates.selectExpr(
            "*",
            f"levenshtein(lower(test_name), known_lower, {max_distance}) AS distance",
        )
        .groupBy("test_name", "uses")
        .agg(
            expr(
                "min(IF(distance >= 0, struct(distance, suggestion), NULL)) AS nearest"
            )
        )
        .select("test_name", "uses", "nearest.suggestion", "nearest.distance")
    )


def hash_deletion_variants(
    names: DataFrame, text: Sql, max_deletions: int, should_expand: Sql = "true"
) -> DataFrame:
    """Hash ``text`` and each distinct variant formed by deleting up to ``max_deletions`` characters from it."""
    variants = names.selectExpr(
        "*", f"{text} AS rest", f"IF({should_expand}, 1, length({text}) + 1) AS cut"
    )
    for _ in range(max_deletions):
        positions = variants.selectExpr(
            "* EXCEPT (cut)", "explode(sequence(cut, length(rest) + 1)) AS next_cut"
        )
        next_variants = positions.selectExpr(
            *names.columns, "overlay(rest, '', next_cut, 1) AS rest", "next_cut"
        )
        variants = next_variants.groupBy(*names.columns, "rest").agg(
            expr("min(next_cut) AS cut")
        )
    return variants.selectExpr(*names.columns, "xxhash64(rest) AS shortening")
