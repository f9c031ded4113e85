"""Build the customer directory and resolve buyer identities across accounts and guest orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.sql import Sql, literal
from shedflow.functions.text import full_name, remove, trimmed
from shedflow.operators.components import find_connected_components
from shedflow.operators.joins import lookup_join
from shedflow.operators.ordering import number_rows
from shedflow.operators.orders import order_view
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop

MIN_PHONE_DIGITS = 7


def build_customer_directory(users: DataFrame) -> DataFrame:
    """Return customers with a ``first_name`` meta entry, numbered by case-insensitive first name, then by id."""
    customers = users.where(
        "user_role = 'customer' AND array_contains(meta.meta_key, 'first_name')"
    ).selectExpr(
        "user_id",
        f"{_user_meta('first_name')} AS first_name",
        f"{_user_meta('last_name')} AS last_name",
        "email",
    )
    numbered = number_rows(
        customers.selectExpr("*", "lower(first_name) AS name"),
        ["name", "user_id"],
        "list_no",
    )
    return numbered.selectExpr(
        "user_id",
        "list_no",
        "first_name",
        "last_name",
        "email",
        f"concat({full_name('first_name', 'last_name')}, ' (', email, ')') AS display_name",
    )


def resolve_buyer_identities(shop: Shop) -> DataFrame:
    """Assign the same buyer id to orders linked transitively by shared accounts, emails or phone numbers.

    Orders that share a contact are linked to its lowest order id rather than pairwise, so there are at
    most three edges per order.
    """
    orders = materialize_to_parquet(
        order_view(shop, phone="_billing_phone").selectExpr(
            "order_id",
            "nullif(customer_id, 0) AS account",
            f"lower({trimmed('email')}) AS email",
            f"{remove('phone', r'\D+')} AS phone",
        )
    )
    contacts = orders.selectExpr(
        "order_id AS node",
        f"""posexplode(array(
            CAST(account AS string),
            IF(contains(email, '@'), email, NULL),
            IF(length(phone) >= {MIN_PHONE_DIGITS}, phone, NULL))) AS (channel, contact)""",
    ).where("contact IS NOT NULL")
    min_order_ids = contacts.groupBy("channel", "contact").agg(
        expr("min(node) AS parent")
    )
    edges = lookup_join(contacts, min_order_ids, ["channel", "contact"]).where(
        "node != parent"
    )
    assigned = orders.join(
        find_connected_components(edges).toDF("order_id", "parent"), "order_id", "left"
    ).selectExpr("order_id", "account", "coalesce(parent, order_id) AS buyer_id")
    buyer_stats = assigned.groupBy("buyer_id").agg(
        expr("count(*) AS buyer_orders"),
        expr("count(DISTINCT account) AS buyer_accounts"),
    )
    return lookup_join(assigned, buyer_stats, "buyer_id").select(
        "order_id", "buyer_id", "buyer_orders", "buyer_accounts"
    )


def _user_meta(key: str) -> Sql:
    """Return the value for ``key`` with the lowest meta id. Entries with null ids sort last, in input order."""
    ranked = f"""transform(filter(meta, entry -> entry.meta_key = {literal(key)}),
        (entry, at) -> struct(entry.meta_id IS NULL AS no_id, entry.meta_id, at, entry.meta_value))"""
    return f"coalesce(array_min({ranked}).meta_value, '')"
