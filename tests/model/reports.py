"""Reference model for reports on normalized tests, computed without approximation."""

import datetime
import itertools
from collections import Counter

from tests.model.orders import (
    notification_outbox,
    order_lines,
    order_view,
    orders_by_id,
)
from tests.model.payloads import item_specimens, normalized_tests
from tests.model.results import applied_lines, results_by_key, writes_in_order
from tests.model.storefront import product_catalog
from tests.model.values import (
    DEFAULT_STATUSES,
    FINAL_RESULTS,
    SEX_TEST,
    PENDING_RESULTS,
    clean,
    group_by,
    truncate_to_month,
    remove_parentheses,
)


def sold_tests(tables):
    return [
        test for test in normalized_tests(tables) if test.status in DEFAULT_STATUSES
    ]


def result_audit(tables):
    names_by_key = {test[:4]: test.name for test in normalized_tests(tables)}
    for key, result in results_by_key(tables).items():
        allowed = PENDING_RESULTS + (
            FINAL_RESULTS[3:]
            if names_by_key.get(key) == SEX_TEST
            else FINAL_RESULTS[:3]
        )
        if result and (key not in names_by_key or result not in allowed):
            yield *key, (
                "bad_value" if key in names_by_key else "no_slot"
            ), names_by_key.get(key), result


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def unknown_test_names(tables):
    catalog_names = {
        clean(remove_parentheses(test))
        for product in product_catalog(tables)
        for test in product.tests
    } - {""}
    for name, count in Counter(test.name for test in normalized_tests(tables)).items():
        if name not in catalog_names:
            distance, closest_match = min(
                (
                    (edit_distance(name.lower(), candidate.lower()), candidate)
                    for candidate in catalog_names
                ),
                default=(3, None),
            )
            yield (
                (name, count, closest_match, distance)
                if distance <= 2
                else (name, count, None, None)
            )


def order_progress(tables):
    for (order_id, status), tests in group_by(
        normalized_tests(tables), lambda t: (t.order_id, t.status)
    ).items():
        result_count = sum(bool(t.result) for t in tests)
        final_count = sum(t.result in FINAL_RESULTS for t in tests)
        stage = (
            "finished"
            if final_count == len(tests)
            else "in_progress" if result_count else "not_started"
        )
        counts = (
            len({(t.item_id, t.no) for t in tests}),
            len(tests),
            result_count,
            final_count,
        )
        yield order_id, status, *counts, stage, status == "wc-completed" and stage != "finished"


def lab_backlog(tables):
    as_of = max(
        (order.created_at for order in order_view(tables) if order.created_at),
        default=None,
    )

    def get_age_bucket(test):
        if not test.created_at:
            return "unknown"
        age_days = (as_of.date() - test.created_at.date()).days
        return (
            "0-7"
            if age_days <= 7
            else "8-30" if age_days <= 30 else "31-90" if age_days <= 90 else "91+"
        )

    pending_tests = [
        t
        for t in normalized_tests(tables)
        if t.status in DEFAULT_STATUSES[1:] and t.result not in FINAL_RESULTS
    ]
    for key, tests in group_by(
        pending_tests, lambda test: (test.name, get_age_bucket(test))
    ).items():
        min_created_at = min(
            (t.created_at for t in tests if t.created_at), default=None
        )
        rerun_count = sum(t.result == "Rerun in progress" for t in tests)
        yield *key, len(tests), len(
            {t.order_id for t in tests}
        ), rerun_count, min_created_at


def _test_identity_key(test):
    return test.customer_id, test.specimen_id.lower(), test.name


def _conclusive_result_histories(tables):
    tests = normalized_tests(tables)
    return group_by(
        (
            t
            for t in tests
            if t.customer_id and t.specimen_id and t.result in FINAL_RESULTS
        ),
        _test_identity_key,
    )


def resample_list(tables):
    histories = _conclusive_result_histories(tables)

    def has_later_final_result(test):
        timestamps = [
            other.created_at
            for other in histories[_test_identity_key(test)]
            if other.created_at
        ]
        return test.created_at and any(
            timestamp > test.created_at for timestamp in timestamps
        )

    resample_tests = [
        t
        for t in sold_tests(tables)
        if t.result in ("Need new shed", "Shed Not Received")
        and not has_later_final_result(t)
    ]
    for key, tests in group_by(
        resample_tests, lambda test: (test.item_id, test.no, test.order_id)
    ).items():
        yield *key, orders_by_id(tables)[key[2]].email, tests[0].specimen_id, sorted(
            {t.name for t in tests}
        )


def test_outcome_rates(tables):
    for name, tests in group_by(
        normalized_tests(tables), lambda test: test.name
    ).items():
        if name != SEX_TEST:
            counts = Counter(test.result for test in tests)
            het, hom, negative = (counts[result] for result in FINAL_RESULTS[:3])
            genotyped = het + hom + negative
            pending = sum(counts[result] for result in PENDING_RESULTS)
            allele_frequency = (het + 2 * hom) / (2 * genotyped) if genotyped else None
            yield name, het, hom, negative, pending, allele_frequency, (
                pending / (genotyped + pending) if genotyped + pending else None
            )


def specimen_history(tables):
    for key, tests in _conclusive_result_histories(tables).items():
        if len(tests) > 1:
            tests.sort(
                key=lambda t: (
                    t.created_at or datetime.datetime.min,
                    t.item_id,
                    t.no,
                    t.kind,
                    t.idx,
                )
            )
            change_count = sum(
                previous.result != current.result
                for previous, current in itertools.pairwise(tests)
            )
            yield *key, len(tests), tests[0].result, tests[-1].result, tests[
                -1
            ].order_id, change_count


def test_demand(tables):
    dated_tests = (test for test in sold_tests(tables) if test.created_at)
    tests_by_month = {
        month: group_by(tests, lambda t: t.name)
        for month, tests in group_by(
            dated_tests, lambda t: truncate_to_month(t.created_at)
        ).items()
    }
    for month_start, tests_by_name in tests_by_month.items():
        previous_month_tests = tests_by_month.get(
            (month_start - datetime.timedelta(days=1)).replace(day=1), {}
        )
        for name, tests in tests_by_name.items():
            rank = 1 + sum(
                len(other_tests) > len(tests) for other_tests in tests_by_name.values()
            )
            counts = (
                len(tests),
                len({t.order_id for t in tests}),
                len({t.customer_id for t in tests} - {0}),
            )
            yield month_start, name, *counts, rank, len(
                previous_month_tests.get(name, [])
            )


def test_revenue(tables):
    allocations = [
        ((line.product_id, test), specimen.price / len(specimen.tests))
        for line in order_lines(tables)
        if orders_by_id(tables)[line.order_id].status in DEFAULT_STATUSES
        for specimen in item_specimens(tables, line.item_id)
        if specimen.price is not None
        for test in specimen.tests
    ]
    for key, rows in group_by(allocations, lambda allocation: allocation[0]).items():
        yield *key, len(rows), float(sum(revenue for _, revenue in rows))


def frequent_test_sets(tables):
    specimen_tests = group_by(
        sold_tests(tables), lambda test: (test.item_id, test.no)
    ).values()
    baskets = [
        names
        for tests in specimen_tests
        if len(names := sorted({test.name for test in tests})) <= 10
    ]
    itemset_counts = Counter(
        items
        for names in baskets
        for size in range(2, 11)
        for items in itertools.combinations(names, size)
    )
    for itemset, count in itemset_counts.items():
        if count >= 2 and count * 200 >= len(baskets):
            yield "\t".join(itemset), len(itemset), count, count / len(baskets)


def exact_reach(tables):
    tests = [
        test for test in sold_tests(tables) if test.customer_id and test.created_at
    ]
    tests_by_period = group_by(
        tests, lambda t: (t.name, str(t.created_at.year))
    ) | group_by(tests, lambda t: (t.name, "all"))
    return {
        key: (
            len(rows),
            len({t.customer_id for t in rows}),
            len({_test_identity_key(t) for t in rows if t.specimen_id}),
        )
        for key, rows in tests_by_period.items()
    }


def exact_turnarounds(tables):
    order_times = {
        line.item_id: orders_by_id(tables)[line.order_id].created_gmt
        for line in order_lines(tables)
    }
    first_final_times, hours_by_month = {}, {}
    for upload, _, key, result in applied_lines(tables):
        if result in FINAL_RESULTS and order_times.get(key[0]):
            first_final_times.setdefault(key, upload.uploaded_at)
    for key, uploaded_at in first_final_times.items():
        if uploaded_at >= order_times[key[0]]:
            hours_by_month.setdefault(
                truncate_to_month(order_times[key[0]]), []
            ).append((uploaded_at - order_times[key[0]]) / datetime.timedelta(hours=1))
    return hours_by_month


def results_since_notice(tables):
    notices_by_order = {
        row[2]: (row[0], row[4], row[1]) for row in notification_outbox(tables)
    }
    writes_by_key = group_by(writes_in_order(tables), lambda write: write[0])
    for test in normalized_tests(tables):
        if (notice := notices_by_order.get(test.order_id)) and (
            slot_writes := writes_by_key[test[:4]]
        ):
            notified_result, (_, _, updated_at, latest_result) = [
                test.result,
                *(
                    result
                    for *_, written_at, result in slot_writes
                    if written_at <= notice[2]
                ),
            ][-1], slot_writes[-1]
            change_type = (
                "added"
                if not notified_result
                else "changed" if latest_result else "withdrawn"
            )
            if notified_result != latest_result:
                yield *test[
                    :4
                ], test.order_id, *notice, test.specimen_id, test.name, notified_result, latest_result, updated_at, change_type
