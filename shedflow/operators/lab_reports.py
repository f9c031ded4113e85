"""Lab operations reports, built on the output of ``normalize.normalized_tests``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.functions.sql import Sql, literal, is_in
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import with_previous_value
from shedflow.operators.orders import (
    HAS_DEFAULT_STATUS,
    IS_ORDER,
    join_line_items,
    month_of,
    get_order_headers,
)
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop
from shedflow.vocabulary import (
    COMPLETED,
    CONCLUSIVE_RESULTS,
    GENOTYPES,
    HETEROZYGOUS,
    HOMOZYGOUS,
    INCONCLUSIVE_RESULTS,
    NEGATIVE,
    OPEN_STATUSES,
    RERUN,
    SAMPLE_NEEDED,
    SEX_TEST,
    SEXES,
)

IS_OPEN: Sql = is_in("order_status", OPEN_STATUSES)
IS_SETTLED: Sql = is_in("result", CONCLUSIVE_RESULTS)

# Turnaround quantiles have a rank error of at most 1 / QUANTILE_ACCURACY of each month's tests.
QUANTILE_ACCURACY = 10_000

# Animals are identified across orders by customer account and case-insensitive specimen ID.
_ANIMAL_TEST_KEY = ["customer_id", "animal", "test_name"]
_IS_SETTLED_FOR_KNOWN_ANIMAL = (
    f"{IS_SETTLED} AND customer_id != 0 AND specimen_id != ''"
)


def audit_results(stored_results: DataFrame, tests: DataFrame) -> DataFrame:
    """Find non-empty stored results that match no ordered test or have an invalid value for their test."""
    is_valid_result = f"""{is_in("result", INCONCLUSIVE_RESULTS)}
        OR IF(test_name = {literal(SEX_TEST)}, {is_in("result", SEXES)}, {is_in("result", GENOTYPES)})"""
    return (
        stored_results.where("result != ''")
        .join(tests.select(*SLOT_KEY, "test_name"), SLOT_KEY, "left")
        .where(f"test_name IS NULL OR NOT ({is_valid_result})")
        .selectExpr(
            *SLOT_KEY,
            "IF(test_name IS NULL, 'no_slot', 'bad_value') AS problem",
            "test_name",
            "result",
        )
    )


def compute_order_progress(tests: DataFrame) -> DataFrame:
    """Compute each order's progress and flag orders completed before all their tests had a conclusive result."""
    counts = tests.groupBy("order_id", "order_status").agg(
        expr("count(DISTINCT item_id, specimen_no) AS specimens"),
        expr("count(*) AS tests"),
        expr("count_if(result != '') AS answered"),
        expr(f"count_if({IS_SETTLED}) AS settled"),
    )
    return counts.selectExpr(
        "*",
        """CASE WHEN settled = tests THEN 'finished'
                WHEN answered = 0 THEN 'not_started'
                ELSE 'in_progress' END AS stage""",
        f"order_status = {literal(COMPLETED)} AND settled < tests AS closed_early",
    )


def compute_backlog(tests: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate pending tests in open orders by name and age band. Age is in days as of the shop's latest order."""
    pending = tests.where(f"{IS_OPEN} AND NOT {IS_SETTLED}")
    pending_with_age = pending.withColumn(
        "today", posts.where(IS_ORDER).selectExpr("max(post_date)").scalar()
    ).selectExpr("*", "datediff(today, created_at) AS age")
    age_band = """CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
                   WHEN age <= 90 THEN '31-90' ELSE '91+' END AS age_band"""
    return pending_with_age.groupBy("test_name", expr(age_band)).agg(
        expr("count(*) AS waiting"),
        expr("count(DISTINCT order_id) AS order_count"),
        expr(f"count_if(result = {literal(RERUN)}) AS reruns"),
        expr("min(created_at) AS oldest"),
    )


def find_specimens_to_resample(tests: DataFrame, orders: DataFrame) -> DataFrame:
    """Find specimens needing a new sample, unless a later order has a conclusive result for that animal and test."""
    needs_sample = f"{HAS_DEFAULT_STATUS} AND {is_in('result', SAMPLE_NEEDED)}"
    relevant_tests = materialize_to_parquet(
        tests.where(f"({needs_sample}) OR ({_IS_SETTLED_FOR_KNOWN_ANIMAL})").selectExpr(
            "item_id",
            "specimen_no",
            "order_id",
            "specimen_id",
            "customer_id",
            "lower(specimen_id) AS animal",
            "test_name",
            "created_at",
            f"{IS_SETTLED} AS settled",
        )
    )
    latest_conclusive = (
        relevant_tests.where("settled")
        .groupBy(*_ANIMAL_TEST_KEY)
        .agg(expr("max(created_at) AS settled_at"))
    )
    specimens = (
        lookup_join(
            relevant_tests.where("NOT settled"),
            latest_conclusive,
            _ANIMAL_TEST_KEY,
            "left",
        )
        .where("(settled_at > created_at) IS NOT TRUE")
        .groupBy("item_id", "specimen_no", "order_id", "specimen_id")
        .agg(expr("sort_array(collect_set(test_name)) AS tests"))
    )
    return lookup_join(specimens, orders, "order_id").select(
        "item_id", "specimen_no", "order_id", "email", "specimen_id", "tests"
    )


def compute_outcome_rates(tests: DataFrame) -> DataFrame:
    """Compute genotype counts, allele frequency and inconclusive rate for each genetic test."""
    counts = (
        tests.where(f"test_name != {literal(SEX_TEST)}")
        .groupBy("test_name")
        .agg(
            expr(f"count_if(result = {literal(HETEROZYGOUS)}) AS heterozygous"),
            expr(f"count_if(result = {literal(HOMOZYGOUS)}) AS homozygous"),
            expr(f"count_if(result = {literal(NEGATIVE)}) AS negative"),
            expr(f"count_if({is_in('result', INCONCLUSIVE_RESULTS)}) AS inconclusive"),
        )
    )
    genotyped_count = "(heterozygous + homozygous + negative)"
    return counts.selectExpr(
        "*",
        f"try_divide(heterozygous + 2 * homozygous, 2 * {genotyped_count}) AS allele_frequency",
        f"try_divide(inconclusive, {genotyped_count} + inconclusive) AS inconclusive_rate",
    )


def find_repeated_tests(tests: DataFrame) -> DataFrame:
    """Find animals with multiple conclusive results for the same test and count how often the result changed."""
    conclusive_tests = materialize_to_parquet(
        tests.where(_IS_SETTLED_FOR_KNOWN_ANIMAL).selectExpr(
            "customer_id",
            "lower(specimen_id) AS animal",
            "test_name",
            "struct(created_at, item_id, specimen_no, kind, test_idx) AS turn",
            "order_id",
            "result",
        )
    )
    histories = materialize_to_parquet(
        conclusive_tests.groupBy(*_ANIMAL_TEST_KEY)
        .agg(
            expr("count(*) AS times_tested"),
            expr("min_by(result, turn) AS first_result"),
            expr("max_by(result, turn) AS last_result"),
            expr("max_by(order_id, turn) AS last_order_id"),
            expr("min(result) != max(result) AS disagrees"),
        )
        .where("times_tested > 1")
    )
    # Only the few histories with conflicting results need to be sorted.
    conflicting_tests = lookup_join(
        conclusive_tests, histories.where("disagrees"), _ANIMAL_TEST_KEY, "left_semi"
    )
    change_counts = (
        with_previous_value(
            conflicting_tests, _ANIMAL_TEST_KEY, ["turn"], previous="result"
        )
        .groupBy(*_ANIMAL_TEST_KEY)
        .agg(expr("count_if(result != previous) AS result_changes"))
    )
    return (
        histories.drop("disagrees")
        .join(change_counts, _ANIMAL_TEST_KEY, "left")
        .fillna(0, ["result_changes"])
    )


def estimate_turnaround_quantiles(file_lines: DataFrame, shop: Shop) -> DataFrame:
    """Estimate quantiles of the hours from order to a test's first conclusive uploaded result, by order month."""
    first_uploads = (
        file_lines.where(f"outcome = 'applied' AND {IS_SETTLED}")
        .groupBy(*SLOT_KEY)
        .agg(expr("min(uploaded_at) AS answered_at"))
    )
    turnaround_hours = "CAST(answered_at - created_gmt AS decimal(24, 6)) / 3600D"
    return (
        lookup_join(
            first_uploads,
            join_line_items(get_order_headers(shop.posts), shop.items),
            "item_id",
        )
        .where("answered_at >= created_gmt")
        .groupBy(expr(f"{month_of('created_gmt')} AS order_month"))
        .agg(
            expr("count(*) AS slots"),
            expr(
                f"percentile_approx({turnaround_hours}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS hours"
            ),
        )
        .selectExpr(
            "order_month",
            "slots",
            "hours[0] AS p50_hours",
            "hours[1] AS p90_hours",
            "hours[2] AS p99_hours",
        )
    )
