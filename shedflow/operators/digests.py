"""Hash-based change detection that compares rows, or an owner's meta, without shuffling the full values.

An owner's digest is a polynomial hash whose coefficients are the hashes of its key-value pairs, ordered by meta
id. It depends on the order of the pairs but not on the ids themselves, which differ between shops. Partial digests
are mergeable, so rows are aggregated in stages by id range and no single task collects all rows of a large owner.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql
from shedflow.operators.joins import hint_shuffle_join
from shedflow.operators.meta import get_owner_column

# Two prime moduli whose squares fit in 64 bits, each with a primitive root used as the polynomial's base.
_HASH_LANES = {"a": (2_147_483_647, 48_271), "b": (2_147_483_399, 40_692)}
# Number of id bits dropped at each aggregation step. Ids are unique, so a group has at most 2^bits rows.
_STEP_BITS = (20, 22, 22)


def row_digest(columns: Iterable[Sql], seed: int = 0) -> Sql:
    """Build a 64-bit hash expression over the columns that is sensitive to nulls and their positions."""
    return f"xxhash64({seed}, {', '.join(f'{column}, {column} IS NULL' for column in columns)})"


def compute_meta_digests(meta: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(owner, digest)`` for each owner with meta rows. The collision probability is 1 in 2^62."""
    merged = (
        _compute_partial_digests(meta, seed)
        .groupBy("owner")
        .agg(expr(f"{_merge_partial_digests()} AS stretch"))
    )
    return merged.selectExpr(
        "owner", "shiftleft(stretch.value_a, 31) + stretch.value_b AS digest"
    )


def find_changed_owners(meta: DataFrame, other_meta: DataFrame) -> DataFrame:
    """Return each ``owner`` whose ordered key-value pairs differ between two tables with the same schema."""
    combined = meta.selectExpr("*", "true AS is_own").unionByName(
        other_meta.selectExpr("*", "false AS is_own")
    )
    differs = expr(
        f"{_merge_partial_digests('is_own')} != {_merge_partial_digests('NOT is_own')} AS differs"
    )
    return (
        _compute_partial_digests(combined, 0, "is_own")
        .groupBy("owner")
        .agg(differs)
        .where("differs")
        .select("owner")
    )


def find_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return new or changed ``source`` rows, projected to the columns of ``target``, whose first column is the key."""
    key = target.columns[0]
    digest = f"{row_digest(target.columns)} AS digest"
    changed = source.selectExpr("*", digest).join(
        hint_shuffle_join(target.selectExpr(key, digest)), [key, "digest"], "left_anti"
    )
    return changed.select(*target.columns)


def _compute_partial_digests(meta: DataFrame, seed: int, *keys: str) -> DataFrame:
    """Compute partial digests for the final merge. ``place`` orders them within each group of owner and ``keys``."""
    pair_hash = f"{row_digest(['meta_key', 'meta_value'], seed)} AS pair"
    hashed_pairs = meta.selectExpr(
        *keys, f"{get_owner_column(meta)} AS owner", "meta_id AS place", pair_hash
    )
    partials = hashed_pairs.selectExpr(
        "* EXCEPT (pair)",
        f"{_partial_digest_struct('pmod(pair, {prime})', '{root}L')} AS stretch",
    )
    for bits in _STEP_BITS[:-1]:
        by_id_range = partials.groupBy(
            *keys, "owner", expr(f"shiftright(place, {bits})")
        )
        partials = by_id_range.agg(expr(_merge_partial_digests())).toDF(
            *keys, "owner", "place", "stretch"
        )
    return partials


def _merge_partial_digests(predicate: Sql = "true") -> Sql:
    """Build an aggregate expression that merges the partial digests matching ``predicate`` in ``place`` order."""
    merge_expr = _partial_digest_struct(
        "(x.value_{lane} * y.scale_{lane} + y.value_{lane}) % {prime}",
        "x.scale_{lane} * y.scale_{lane} % {prime}",
    )
    sorted_partials = f"sort_array(collect_list(IF({predicate}, struct(place, stretch), NULL))).stretch"
    return f"aggregate({sorted_partials}, {_partial_digest_struct('0L', '1L')}, (x, y) -> {merge_expr})"


def _partial_digest_struct(value_template: str, scale_template: str) -> Sql:
    """Build a struct with each lane's hash value and scale, the multiplier applied to preceding terms on merge."""
    fields = (
        f"{template.format(lane=lane, prime=prime, root=root)} AS {name}_{lane}"
        for lane, (prime, root) in _HASH_LANES.items()
        for name, template in {"value": value_template, "scale": scale_template}.items()
    )
    return f"struct({', '.join(fields)})"
