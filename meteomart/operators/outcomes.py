"""Derive request outcomes from the attempt log, and select the rows that can be committed to the history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)

from meteomart.operators.lookups import join_lookup
from meteomart.operators.responses import attach_daily, with_verdict
from meteomart.retry import DEFAULT_POLICY, SUCCESS, RetryPolicy
from meteomart.schema import REQUEST_KEY

OUTCOMES = ("ok", "empty", "skipped", "malformed", "exhausted")
STOPPING_OUTCOMES = ("malformed", "exhausted")

# Deterministic arrival order for fetched rows, independent of task completion order.
FETCH_ORDER = ("run_date", "block_start", "block_end", "entry_index")


def _backoff_step(status: Column, policy: RetryPolicy) -> Column:
    """Return the policy's backoff step for a retryable status, or null for a terminal status."""
    steps = policy.wait_steps().items()
    return coalesce(
        *(
            when(status.eqNullSafe(retryable_status), step)
            for retryable_status, step in steps
        )
    )


def fetch_outcomes(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replay the retry policy over the attempt log to determine each request's ``outcome``.

    The first terminal (non-retryable) attempt sets the outcome: ``skipped`` if it was rejected, or ``ok``,
    ``empty`` or ``malformed``, depending on the body, if it succeeded. A request with no terminal attempt is
    ``exhausted``. Log rows after the terminal or the last allowed attempt are ignored.

    Bodies are reduced to verdicts during the scan, and each task emits at most ``max_attempts`` rows per
    request, so the single shuffle has small rows and no hot key.
    """
    status = col("http_status")
    backoff_step = col("wait_step")
    request_window = Window.partitionBy(*REQUEST_KEY).orderBy("response_id")
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    effective_attempts = (
        with_verdict(attempts)
        .select(*REQUEST_KEY, "response_id", "http_status", "verdict")
        .withColumn("attempt", row_number().over(request_window))
        .filter(col("attempt") <= policy.max_attempts)
        .withColumn("wait_step", _backoff_step(status, policy))
        .withColumn(
            "earlier_decisions", count_if(backoff_step.isNull()).over(preceding_window)
        )
        .filter(col("earlier_decisions") == 0)
    )

    def get_terminal_value(value: Column) -> Column:
        return F.max(when(backoff_step.isNull(), value))

    outcome = (
        when(status != SUCCESS, "skipped")
        .when(col("verdict").isin("ok", "empty"), col("verdict"))
        .otherwise("malformed")
    )
    return effective_attempts.groupBy(*REQUEST_KEY).agg(
        coalesce(get_terminal_value(outcome), lit("exhausted")).alias("outcome"),
        F.max("attempt").alias("attempts"),
        get_terminal_value(col("response_id")).alias("response_id"),
        get_terminal_value(status).alias("http_status"),
        F.sum(coalesce(backoff_step * col("attempt"), lit(0))).alias(
            "min_wait_seconds"
        ),
    )


def committable_blocks(outcomes: DataFrame) -> DataFrame:
    """Assign each row of :func:`fetch_outcomes` an ``action``: ``commit``, ``drop`` or ``retry``.

    The next run resumes after a province's latest stored date, so committing a block that follows a failed one
    would leave a permanent gap. Every block from the province's first failure in the run (``stop_at``) onward is
    therefore retried, regardless of its own outcome.
    """
    first_failures = (
        outcomes.filter(col("outcome").isin(*STOPPING_OUTCOMES))
        .groupBy(col("run_date").alias("_run"), col("province_name").alias("_province"))
        .agg(F.min("block_start").alias("stop_at"))
    )
    # A window would put all rows of a skewed province in one task. Null-safe keys force a separate shuffle on
    # each side of this join, which lets adaptive query execution split the skewed partition.
    join_condition = [
        col("run_date").eqNullSafe(col("_run")),
        col("province_name").eqNullSafe(col("_province")),
    ]
    action = (
        when(col("block_start") >= col("stop_at"), "retry")
        .when(col("outcome") == "ok", "commit")
        .otherwise("drop")
    )
    return (
        outcomes.join(first_failures, join_condition, "left")
        .drop("_run", "_province")
        .withColumn("action", action)
    )


def collector_run_report(outcomes: DataFrame) -> DataFrame:
    """Summarise :func:`fetch_outcomes` per run: requests by outcome, attempts, wait time and stopped provinces."""
    metrics = {
        "requests": count("*"),
        **{
            f"{outcome}_requests": count_if(col("outcome") == outcome)
            for outcome in OUTCOMES
        },
        "attempts": F.sum("attempts"),
        "min_wait_seconds": F.sum("min_wait_seconds"),
    }
    province_metrics = outcomes.groupBy("run_date", "province_name").agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        bool_or(col("outcome").isin(*STOPPING_OUTCOMES)).alias("stopped"),
    )
    return (
        province_metrics.groupBy("run_date")
        .agg(
            count("*").alias("provinces"),
            *(F.sum(name).alias(name) for name in metrics),
            count_if("stopped").alias("stopped_provinces"),
        )
        .withColumn("is_complete", col("stopped_provinces") == 0)
    )


def usable_responses(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the attempts that produced an ``ok`` outcome. Skipped, empty and failed requests are excluded."""
    ok_response_ids = outcomes.filter(col("outcome") == "ok").select("response_id")
    return join_lookup(
        attempts.filter(col("http_status") == SUCCESS),
        ok_response_ids,
        ["response_id"],
        "left_semi",
    )


def decode_fetched_rows(attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Decode :func:`usable_responses` into history rows, including the ``FETCH_ORDER`` columns."""
    return attach_daily(
        usable_responses(attempts, outcomes).select(*REQUEST_KEY, "body")
    )


def decode_committed_rows(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Apply :func:`decode_fetched_rows` to all committable blocks in the log."""
    blocks = committable_blocks(fetch_outcomes(attempts, policy))
    return decode_fetched_rows(attempts, blocks.filter(col("action") == "commit"))
