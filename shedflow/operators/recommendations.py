"""Recommend tests based on the orders of customers with the same favourite tests.

Breeders focus on a few traits, which are reflected in their most-ordered tests (*favourites*). For each
favourite, the other tests are ranked by popularity among the customers who share it. A test's score for a
customer is its highest across that customer's favourites, with global popularity as the fallback.

The cost is linear in the size of the order history. For a customer who has ordered n distinct tests, the
top k new tests lie within the first n + k positions of each ranking, so reading only those is still exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import with_exclusive_running_sum
from shedflow.sources.scratch import materialize_to_parquet

MAX_FAVOURITES = 2
MAX_RECOMMENDATIONS = 5

# Sentinel favourite assigned to every customer. It cannot collide with a real test name.
_GLOBAL_RANKING_KEY: Sql = "''"


def aggregate_purchases(sold_tests: DataFrame, is_history: Sql) -> DataFrame:
    """Count historical purchases (``times``) and flag subsequent ones (``later``) per customer and test name."""
    aggregations = expr(f"count_if({is_history}) AS times"), expr(
        f"bool_or(NOT ({is_history})) AS later"
    )
    return sold_tests.groupBy("customer_id", "test_name").agg(*aggregations)


def generate_candidates(
    purchases: DataFrame, top_k: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top unpurchased tests per ranking, with the ranking's ``favourite`` and ``score``."""
    history = purchases.where("times > 0").drop("later")
    customer_profiles = materialize_to_parquet(
        _top_n_per_customer(history, "times", MAX_FAVOURITES)
        .groupBy("customer_id")
        .agg(
            expr(
                f"array_append(collect_list(test_name), {_GLOBAL_RANKING_KEY}) AS favourites"
            )
        )
        .join(
            history.groupBy("customer_id").agg(expr("count(*) AS owned")), "customer_id"
        )
    )
    cooccurrences = materialize_to_parquet(
        lookup_join(history, customer_profiles, "customer_id")
        .selectExpr("test_name", "explode(favourites) AS favourite")
        .where("test_name != favourite")
        .groupBy("favourite", "test_name")
        .agg(expr("count(*) AS customers"), expr("-count(*) AS rarity"))
    )
    totals = cooccurrences.groupBy("favourite").agg(expr("sum(customers) AS total"))
    ranked = with_exclusive_running_sum(
        cooccurrences, ["favourite"], ["rarity", "test_name"], place="1"
    )
    rankings = lookup_join(ranked, totals, "favourite").selectExpr(
        "favourite",
        "place",
        "test_name",
        f"customers / (total + 1) - IF(favourite = {_GLOBAL_RANKING_KEY}, 1, 0) AS score",
    )
    candidate_ranks = customer_profiles.selectExpr(
        "*", "explode(favourites) AS favourite"
    ).selectExpr(
        "customer_id",
        "favourite",
        f"explode(sequence(0L, owned + {top_k} - 1)) AS place",
    )
    candidates = lookup_join(candidate_ranks, rankings, ["favourite", "place"])
    return candidates.join(history, ["customer_id", "test_name"], "left_anti")


def recommend(candidates: DataFrame, top_k: int = MAX_RECOMMENDATIONS) -> DataFrame:
    """Return each customer's highest-scoring tests from ``generate_candidates``, ranked from 1."""
    scored = candidates.groupBy("customer_id", "test_name").agg(
        expr("max(score) AS score")
    )
    return _top_n_per_customer(scored, "score", top_k).select(
        "customer_id", "pick_no", "test_name", "score"
    )


def evaluate(
    candidates: DataFrame, purchases: DataFrame, top_k: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Count the recommendations that were later ordered, for both the model and a popularity baseline."""
    personalized = recommend(candidates, top_k).selectExpr("*", "true AS learned")
    baseline = recommend(
        candidates.where(f"favourite = {_GLOBAL_RANKING_KEY}"), top_k
    ).selectExpr("*", "false")
    hits = personalized.union(baseline).join(
        purchases.where("later"), ["customer_id", "test_name"], "left_semi"
    )
    return hits.selectExpr(
        "count_if(learned) AS hits", "count_if(NOT learned) AS baseline_hits"
    )


def _top_n_per_customer(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per customer by ``order_col``.

    Spark also applies the row-number limit before the shuffle, so each task shuffles at most ``n`` rows per customer.
    """
    rank = f"row_number() OVER (PARTITION BY customer_id ORDER BY {order_col} DESC, test_name) AS pick_no"
    return df.selectExpr("*", rank).where(f"pick_no <= {n}")
