"""Specimen pricing expressions. Each reads the catalog columns of the specimen's product.

Checkout and the order form differ when no tier matches the specimen's test count: checkout
charges the full-panel price, while the form quotes zero.
"""

from shedflow.functions.arrays import last_element
from shedflow.functions.sql import Sql
from shedflow.functions.text import to_money

# The last tier entered, which is not necessarily the largest or the most expensive.
_FULL_PANEL_PRICE = last_element("tier_prices")


def checkout_price(test_count: Sql) -> Sql:
    """Return the price charged at checkout."""
    return _price(test_count, without_tier=_FULL_PANEL_PRICE)


def quoted_price(test_count: Sql) -> Sql:
    """Return the price quoted on the order form."""
    return _price(test_count, without_tier="0")


def _price(test_count: Sql, without_tier: Sql) -> Sql:
    tier_price = (
        f"get(tier_prices, CAST(array_position(tier_counts, {test_count}) AS int) - 1)"
    )
    return to_money(f"""CASE WHEN {test_count} >= threshold THEN {_FULL_PANEL_PRICE}
                 WHEN {test_count} = 0 THEN 0
                 ELSE coalesce({tier_price}, {without_tier}) END""")
