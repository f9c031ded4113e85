"""Train models on orders before a cutoff date, then predict and evaluate on orders on or after it."""

import datetime

from shedflow.functions.sql import literal
from shedflow.jobs.payloads import get_current_tests
from shedflow.operators import carriers, recommendations
from shedflow.operators.orders import has_default_status
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.store import Store
from shedflow.vocabulary import Conventions

DEFAULT_CUTOFF = datetime.date(2025, 3, 1)


def predict_carriers(
    store: Store,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    conventions: Conventions = Conventions(),
) -> Store:
    """Publish ``carrier_model``, the saved model's ``carrier_predictions``, and ``carrier_evaluation``."""
    return write_carriers(store, cutoff, conventions).commit()


def write_carriers(
    store: Store, cutoff: datetime.date, conventions: Conventions
) -> Store:
    """Write the output of ``predict_carriers`` without committing."""
    with scratch_scope(store.spark):
        examples = materialize_to_parquet(
            carriers.build_examples(get_current_tests(store, conventions=conventions))
        )
        is_training = f"CAST(created_at AS date) < {literal(cutoff)}"
        store = store.write(
            {"carrier_model": carriers.fit(examples.where(is_training))}
        )
        model = store.table("carrier_model")
        store = store.write(
            {
                "carrier_predictions": carriers.predict(
                    model, examples.where(f"NOT ({is_training})")
                )
            }
        )
        return store.write(
            {
                "carrier_evaluation": carriers.evaluate(
                    model, store.table("carrier_predictions")
                )
            }
        )


def recommend_tests(
    store: Store,
    cutoff: datetime.date = DEFAULT_CUTOFF,
    conventions: Conventions = Conventions(),
) -> Store:
    """Publish per-customer ``recommendations`` and their ``recommendation_evaluation``."""
    return write_recommendations(store, cutoff, conventions).commit()


def write_recommendations(
    store: Store, cutoff: datetime.date, conventions: Conventions
) -> Store:
    """Write the output of ``recommend_tests`` without committing."""
    is_registered_customer_sale = f"{has_default_status(conventions)} AND created_at IS NOT NULL AND customer_id != 0"
    tests = get_current_tests(store, is_registered_customer_sale, conventions)
    with scratch_scope(store.spark):
        purchases = materialize_to_parquet(
            recommendations.aggregate_purchases(
                tests, f"CAST(created_at AS date) < {literal(cutoff)}"
            )
        )
        candidates = materialize_to_parquet(
            recommendations.generate_candidates(purchases)
        )
        return store.write(
            {
                "recommendations": recommendations.recommend(candidates),
                "recommendation_evaluation": recommendations.evaluate(
                    candidates, purchases
                ),
            }
        )
