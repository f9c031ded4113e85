"""Determine the recipients of order notification emails. Delivery is handled by the mail system."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions.slot_keys import SLOT_KEY
from shedflow.operators.joins import lookup_join
from shedflow.operators.orders import order_view
from shedflow.operators.results import WRITE_STRUCT
from shedflow.sources.shop import Shop


def get_notification_requests(requests: DataFrame) -> DataFrame:
    """Return all result notification requests and the opted-in completion notification requests."""
    eligible = requests.where(
        "request_type = 'notify_results' OR (request_type = 'notify_completed' AND opt_in = 'yes')"
    )
    return eligible.selectExpr(
        "request_id",
        "requested_at",
        "post_id AS order_id",
        "IF(request_type = 'notify_results', 'results', 'completed') AS notice",
    )


def get_recipients(shop: Shop) -> DataFrame:
    """Return the contact details of orders that have an email address."""
    return (
        order_view(shop).where("email != ''").select("order_id", "email", "first_name")
    )


def build_outbox_rows(requests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Deduplicate the ``get_notification_requests`` output and inner join it to ``recipients`` on ``order_id``."""
    return lookup_join(requests.distinct(), recipients, "order_id").select(
        *requests.columns, "email", "first_name"
    )


def find_results_changed_since_notice(
    outbox: DataFrame, tests: DataFrame, writes: DataFrame
) -> DataFrame:
    """Find normalized tests whose result has changed since their order's latest notification.

    The stored result is treated as older than all ``writes``. A write at the exact notification time counts as notified.
    """
    latest_notices = outbox.groupBy("order_id").agg(
        expr("max(struct(requested_at, request_id, email)) AS notice")
    )
    detail_columns = ["order_id", "notice", "specimen_id", "test_name", "stored"]
    notified_tests = lookup_join(
        tests.withColumnRenamed("result", "stored"), latest_notices, "order_id"
    ).select(*SLOT_KEY, *detail_columns)
    return (
        lookup_join(writes, notified_tests, SLOT_KEY)
        .groupBy(*notified_tests.columns)
        .agg(
            expr(f"max({WRITE_STRUCT}) AS current"),
            expr(
                f"coalesce(max(IF(written_at <= notice.requested_at, {WRITE_STRUCT}, NULL)).result, stored) AS notified"
            ),
        )
        .where("current.result != notified")
        .selectExpr(
            *(
                *SLOT_KEY,
                "order_id",
                "notice.request_id",
                "notice.email",
                "notice.requested_at AS notified_at",
            ),
            *(
                "specimen_id",
                "test_name",
                "notified AS notified_result",
                "current.result AS current_result",
            ),
            "current.written_at",
            """CASE WHEN notified = '' THEN 'added'
                    WHEN current.result = '' THEN 'withdrawn'
                    ELSE 'changed' END AS change_type""",
        )
    )
