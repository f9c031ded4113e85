"""Predict the probability of a positive test result from customer-reported genetics.

The signal is how the text qualifies the tested trait, e.g. no mention, ``poss het`` or ``66% het``.
The model counts positive results in increasingly specific *contexts*, from all tests down to one wording for
one trait. Predictions use hierarchical smoothing: starting from a prior of 0.5, they move towards each context's
positive rate according to its sample size, so an unseen wording or trait backs off to a broader context.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.functions.sql import literal, project_once, is_in
from shedflow.functions.text import remove, strip_parentheses
from shedflow.operators.joins import lookup_join
from shedflow.vocabulary import GENOTYPES, NEGATIVE, SEX_TEST

# Pseudo-count: the number of results at which a context has the same weight as the prior from broader contexts.
PRIOR_WEIGHT = 30


def build_examples(tests: DataFrame) -> DataFrame:
    """Build ``contexts`` features for dated genetic tests. The ``carrier`` label is null until there is a genotype."""
    normalized = tests.where(
        f"created_at IS NOT NULL AND test_name != {literal(SEX_TEST)}"
    ).selectExpr(
        "*",
        project_once(
            trait="lower(test_name)", stated=f"lower({strip_parentheses('genetics')})"
        ),
    )
    # The wording is the text before the trait in its clause; '/' is the sentinel for an unmentioned trait.
    qualifier = f"trim({remove('substring_index(stated, trait, 1)', r'(?s)\A.*[,;/]')})"
    last_word = "substring_index(wording, ' ', -1)"
    last_bigram = "substring_index(wording, ' ', -2)"
    return normalized.selectExpr(
        "*", f"IF(contains(stated, trait), {qualifier}, '/') AS wording"
    ).selectExpr(
        *SLOT_KEY,
        "test_name",
        "created_at",
        f"IF({is_in('result', GENOTYPES)}, result != {literal(NEGATIVE)}, NULL) AS carrier",
        f"array('', string(wording = '/'), {last_word}, {last_bigram}, concat({last_bigram}, ',', trait)) AS contexts",
    )


def fit(training: DataFrame) -> DataFrame:
    """Count positive and total results per context in one pass, with partial aggregation before the shuffle."""
    return (
        training.where("carrier IS NOT NULL")
        .selectExpr("carrier", "posexplode(contexts) AS (depth, context)")
        .groupBy("depth", "context")
        .agg(expr("count_if(carrier) AS carriers"), expr("count(*) AS results"))
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the ``probability`` of a positive result, computed once per distinct set of contexts."""
    context_counts = "sort_array(collect_list(struct(depth, carriers, results)))"
    posterior = f"(coalesce(seen.carriers, 0) + {PRIOR_WEIGHT} * prior) / (coalesce(seen.results, 0) + {PRIOR_WEIGHT})"
    contexts = (
        examples.select("contexts")
        .distinct()
        .selectExpr("contexts", "posexplode(contexts) AS (depth, context)")
    )
    estimates = (
        lookup_join(contexts, model, ["depth", "context"], "left")
        .groupBy("contexts")
        .agg(
            expr(
                f"aggregate({context_counts}, 0.5D, (prior, seen) -> {posterior}) AS probability"
            )
        )
    )
    return lookup_join(examples, estimates, "contexts").select(
        *SLOT_KEY, "test_name", "carrier", "probability"
    )


def evaluate(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error on labelled rows, for the model and for a constant training base rate."""
    base_rate = (
        model.where("depth = 0")
        .selectExpr("coalesce(max(carriers / results), 0.5D)")
        .scalar()
    )
    return predictions.withColumn("share", base_rate).selectExpr(
        "count(carrier) AS labelled_rows",
        "avg(pow(CAST(carrier AS int) - probability, 2)) AS squared_error",
        "avg(pow(CAST(carrier AS int) - share, 2)) AS baseline_squared_error",
    )
