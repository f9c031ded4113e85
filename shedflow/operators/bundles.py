"""Find tests that are frequently ordered together, as candidates for new bundles."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.operators.orders import HAS_DEFAULT_STATUS
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.vocabulary import MANUAL_PICK_LIMIT


def find_frequent_itemsets(
    tests: DataFrame,
    *,
    one_in: int = 200,
    min_baskets: int = 2,
    pick_limit: int = MANUAL_PICK_LIMIT,
) -> DataFrame:
    """Find sets of two or more tests ordered for at least ``min_baskets`` specimens, with support >= ``1 / one_in``.

    Specimens with more than ``pick_limit`` distinct tests are excluded: their tests come from a preset
    and do not reflect customer choices.
    """
    baskets = materialize_to_parquet(
        tests.where(HAS_DEFAULT_STATUS)
        .groupBy("item_id", "specimen_no")
        .agg(expr("collect_set(test_name) AS names"))
        .where(f"size(names) <= {pick_limit}")
        .select("names")
    )
    basket_count = max(baskets.count(), 1)
    min_frequency = max(min_baskets, -(-basket_count // one_in))
    # Subtract 0.5 so that rounding in FPGrowth cannot raise the minimum frequency by one.
    fp_growth = FPGrowth(
        itemsCol="names", minSupport=min((min_frequency - 0.5) / basket_count, 1.0)
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(f"size(items) > 1 AND freq >= {min_frequency}")
        .selectExpr(
            r"array_join(sort_array(items), '\t') AS test_set",
            "size(items) AS set_size",
            "freq AS baskets",
            f"freq / {basket_count} AS support",
        )
    )
