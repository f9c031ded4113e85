"""Protect result keys written by the live shop's lab from being overwritten by another shop's extract.

Only result rows are joined against the held keys. Payloads and all other rows are separated by meta key prefix
during the scan and bypass the join.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shedflow.functions.slot_keys import RESULT_META_KEY, SLOT_KEY, has_result_prefix
from shedflow.functions.sql import Sql
from shedflow.operators.joins import lookup_join
from shedflow.operators.results import get_stored_results, with_results

_MAY_BE_HELD: Sql = has_result_prefix("meta_key")


@dataclass(frozen=True)
class HeldResults:
    """Protected result ``keys (order_item_id, meta_key)``. Cleared results are also held, so they stay empty."""

    keys: DataFrame

    @classmethod
    def of(cls, writes: DataFrame) -> "HeldResults":
        """Create an instance from the distinct slot keys in ``writes``."""
        return cls(
            writes.selectExpr(
                "item_id AS order_item_id", f"{RESULT_META_KEY} AS meta_key"
            ).distinct()
        )

    def where(self, predicate: Sql) -> "HeldResults":
        """Filter the keys by a predicate on ``order_item_id``, which is pushed down to the scan of the writes."""
        return HeldResults(self.keys.where(predicate))

    def rows(self, itemmeta: DataFrame) -> DataFrame:
        """Return the item meta rows that match a held key."""
        return self._joined(itemmeta, "left_semi")

    def other_rows(self, itemmeta: DataFrame) -> DataFrame:
        """Return the item meta rows that do not match a held key."""
        return itemmeta.where(f"{_MAY_BE_HELD} IS NOT TRUE").unionByName(
            self._joined(itemmeta, "left_anti")
        )

    def overruled(self, staged_meta: DataFrame, live_meta: DataFrame) -> DataFrame:
        """Return the held slot keys whose ``staged_result`` is non-empty and differs from their ``live_result``."""
        staged_results = get_stored_results(self.rows(staged_meta)).selectExpr(
            *SLOT_KEY, "result AS staged_result"
        )
        conflicts = with_results(staged_results, live_meta).where(
            "staged_result NOT IN ('', result)"
        )
        return conflicts.withColumnRenamed("result", "live_result")

    def _joined(self, itemmeta: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            itemmeta.where(_MAY_BE_HELD), self.keys, self.keys.columns, how
        )
