from datetime import date

from meteomart.operators.outcomes import (
    collector_run_report,
    committable_blocks,
    decode_committed_rows,
    fetch_outcomes,
    usable_responses,
)
from meteomart.retry import RetryPolicy
from tests.builders import attempt, attempt_log, collect_sorted_tuples

EMPTY_RESPONSE_BODY = '{"hourly": {"time": []}, "daily": {"time": []}}'
OUTCOME_COLUMNS = (
    "province_name",
    "outcome",
    "attempts",
    "http_status",
    "min_wait_seconds",
)


def test_first_non_retryable_status_determines_outcome(spark):
    statuses_by_province = {
        "a": [429, 503, None, 200, 400, 429],
        "b": [501, 200],
        "c": [429] * 6 + [200],
        "d": [500, 502],
        "e": [504] * 5 + [200],
    }
    log = [
        attempt(status, province=name)
        for name, statuses in statuses_by_province.items()
        for status in statuses
    ]
    log += [
        attempt(province="f", body=EMPTY_RESPONSE_BODY),
        attempt(province="g", body="{"),
        attempt(province="g"),
    ]
    outcomes = fetch_outcomes(attempt_log(spark, log))
    assert collect_sorted_tuples(outcomes, *OUTCOME_COLUMNS, "response_id") == [
        ("a", "ok", 4, 200, 60 + 2 * 20 + 3 * 10, 4),
        ("b", "skipped", 1, 501, 0, 7),
        ("c", "exhausted", 6, None, 21 * 60, None),
        ("d", "exhausted", 2, None, 3 * 20, None),
        ("e", "ok", 6, 200, 15 * 20, 23),
        ("f", "empty", 1, 200, 0, 24),
        ("g", "malformed", 1, 200, 0, 25),
    ]


def test_outcomes_respect_custom_retry_policy(spark):
    log = attempt_log(spark, map(attempt, [429, 429, 200]))
    outcomes = fetch_outcomes(log, RetryPolicy(max_attempts=2, rate_limit_step=1))
    assert collect_sorted_tuples(outcomes, *OUTCOME_COLUMNS) == [
        ("A", "exhausted", 2, None, 3)
    ]


def mixed_log(spark):
    return attempt_log(
        spark,
        [
            *(
                attempt(status, day, "A")
                for day, status in [(3, 200), (1, 200), (4, 429), (2, 429), (5, 404)]
            ),
            attempt(200, 2, "A", block_end=date(2024, 1, 9)),
            *(
                attempt(status, day, "a")
                for day, status in [(1, 200), (2, 400), (4, 200)]
            ),
            attempt(200, 3, "a", body=EMPTY_RESPONSE_BODY),
            attempt(200, 1, "B", body="<html>"),
            attempt(200, 6, "A", run_date=date(2024, 2, 2)),
        ],
    )


def test_failure_marks_later_blocks_for_retry_within_same_province_and_run(spark):
    blocks = committable_blocks(fetch_outcomes(mixed_log(spark)))
    assert collect_sorted_tuples(
        blocks.selectExpr("province_name", "day(block_start)", "day(stop_at)", "action")
    ) == [
        ("A", 1, 2, "commit"),
        *(("A", day, 2, "retry") for day in (2, 2, 3, 4, 5)),
        ("A", 6, None, "commit"),
        ("B", 1, 1, "retry"),
        ("a", 1, None, "commit"),
        ("a", 2, None, "drop"),
        ("a", 3, None, "drop"),
        ("a", 4, None, "commit"),
    ]


def test_only_committed_blocks_produce_history_rows(spark):
    log = mixed_log(spark)
    assert collect_sorted_tuples(
        usable_responses(log, fetch_outcomes(log)), "response_id"
    ) == [(n,) for n in (1, 2, 6, 7, 9, 12)]
    committed_days = (
        decode_committed_rows(log)
        .selectExpr("province_name", "day(observed_at)")
        .distinct()
    )
    assert collect_sorted_tuples(committed_days) == [
        ("A", 1),
        ("A", 6),
        ("a", 1),
        ("a", 4),
    ]


def test_run_report_aggregates_outcomes_per_run(spark):
    assert collect_sorted_tuples(
        collector_run_report(fetch_outcomes(mixed_log(spark)))
    ) == [
        (date(2024, 2, 1), 3, 11, 5, 1, 2, 1, 2, 11, 120, 2, False),
        (date(2024, 2, 2), 1, 1, 1, 0, 0, 0, 0, 1, 0, 0, True),
    ]
