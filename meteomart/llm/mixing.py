"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a word budget, which is first filled with as many full epochs as fit. For the remainder, every
document is assigned an exponential sampling key divided by its quality, and documents are selected in ascending
key order until their sizes add up to the remainder. This is quality-weighted sampling without replacement.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from meteomart.llm.columns import text_or_empty, temp_column_name, with_struct_fields
from meteomart.llm.prefix_sums import slice_count, uniform, with_exclusive_prefix_sum
from meteomart.operators.lookups import with_join_hint
from meteomart.operators.ranking import add_global_row_number
from meteomart.storage import store, temporary_folder

MIN_QUALITY = 1e-6


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a dict keyed by source, where missing sources get weight 0, or a sequence assigned
    round-robin to the sources in code-point order, nulls last. The total target size is ``budget`` times the corpus
    size, and each source is capped at ``max_epochs`` times its own size.
    """

    weights: Sequence[float] | dict[str | None, float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or not all(
            0 <= number < math.inf
            for number in (*weights, self.budget, self.max_epochs)
        ):
            raise ValueError(
                "A recipe needs weights, and its numbers must be finite and not negative."
            )

    def weight_of(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, dict):
            cases = (
                when(source.eqNullSafe(lit(name)), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return get(
            lit([float(weight) for weight in self.weights]),
            ((rank - 1) % len(self.weights)).cast("int"),
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def prose_quality(text: Column | str) -> Column:
    """Score text from 0 to 1, steeply penalising the fraction of digits and symbols. Null for null or empty text."""
    return F.pow(
        try_divide(length(regexp_replace(text, r"[^\p{L}\p{M}\s]+", "")), length(text)),
        4,
    )


def _solve_words_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Find the scale at which the targets ``min(ceiling, scale * weight)`` exhaust the budget or are all capped."""
    scale = 0.0
    while True:
        is_capped = col("ceiling") <= scale * col("weight")
        totals_df = sources_df.agg(
            F.sum(when(is_capped, col("ceiling"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        capped_size, uncapped_weight = totals_df.first()
        if (
            not uncapped_weight
            or (next_scale := (budget - (capped_size or 0)) / uncapped_weight) <= scale
        ):
            return scale
        scale = next_scale


def _compute_source_targets(draws_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's rank (as ``group``), size, target, full epoch count and partial-epoch word budget."""
    sizes_df = draws_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = add_global_row_number(
        sizes_df, "group", asc_nulls_last("source")
    ).withColumns(
        {
            "weight": config.weight_of(col("source"), col("group")),
            "ceiling": col("source_size") * float(config.max_epochs),
        }
    )
    scale = _solve_words_per_weight(
        sources_df,
        config.budget * (sources_df.agg(F.sum("source_size")).first()[0] or 0),
    )
    target = least("ceiling", scale * col("weight"))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - epochs * col("source_size")
    return sources_df.select(
        "source",
        "group",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )


def _find_partial_epoch_cutoffs(
    draws_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Return the key and id of the last document in each source's partial epoch.

    A document is included if more than half of it fits in the remaining budget.
    """
    remainders_df = with_join_hint(
        targets_df.filter(col("rest") > 0).select(
            col("source").alias("name"), "group", "rest"
        )
    )
    # The log of an exponential key has density below 1 regardless of quality, so equal-width slices have bounded size.
    sliced_df = draws_df.join(
        remainders_df, col("source").eqNullSafe(col("name"))
    ).select(
        "group",
        "rest",
        "key",
        "id",
        "size",
        floor(col("key") * slice_count(draws_df.count())).alias("slice"),
    )
    return (
        with_exclusive_prefix_sum(sliced_df, col("size"), "key", "id", "size")
        .filter(col("total_before") + col("size") / 2 < col("rest"))
        .groupBy("group")
        .agg(F.max(struct("key", "id")).alias("last"))
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each row appears in the mix.

    ``size`` and ``quality`` default to ``word_count`` and ``prose_quality`` of the ``text`` column. Documents are
    never split, so a source misses its target by at most half a document. Sampling keys are derived from the id and
    seed, so results are deterministic. Only sizes and keys are sorted; documents are joined to one row per source.

    Null is a valid source or id. A null or negative size counts as 0. A quality that is null, non-finite or below
    ``MIN_QUALITY`` counts as ``MIN_QUALITY``. Duplicate rows each count towards their source's size and share a
    key, so they are selected or dropped together. Existing columns with the output names are overwritten.
    """
    size = word_count("text") if size is None else size
    quality = (prose_quality("text") if quality is None else quality).cast("double")
    finite_quality = get(F.filter(array(quality), lambda value: value < math.inf), 0)
    id_string = col(id_column).cast("string")
    exponential = -log(uniform(id_string, lit(f"mix {config.seed}")))
    draw = struct(
        col(source_column).cast("string").alias("source"),
        id_string.alias("id"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        (log(exponential) - log(greatest(finite_quality, lit(MIN_QUALITY)))).alias(
            "key"
        ),
    )
    with temporary_folder(docs.sparkSession, "mix") as folder:
        draws_df = store(docs.select(draw.alias("draw")).select("draw.*"), folder)
        targets_df = _compute_source_targets(draws_df, config)
        source_plans_df = with_join_hint(
            targets_df.join(
                _find_partial_epoch_cutoffs(draws_df, targets_df), "group", "left"
            )
        )

    draw_column = temp_column_name("draw")
    plan_column = temp_column_name("plan")
    doc_draw = col(draw_column)
    plan = col(plan_column)
    joined_df = docs.withColumn(draw_column, draw).join(
        source_plans_df.select(struct("*").alias(plan_column)),
        doc_draw["source"].eqNullSafe(plan["source"]),
    )
    in_partial_epoch = (
        struct(doc_draw["key"].alias("key"), doc_draw["id"].alias("id")) <= plan["last"]
    )
    result = struct(
        doc_draw["size"].alias("size"),
        plan["source_size"].alias("source_size"),
        plan["target"].alias("target"),
        (plan["epochs"] + when(in_partial_epoch, 1).otherwise(0)).alias("copies"),
    )
    return with_struct_fields(joined_df, result).drop(draw_column, plan_column)


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated by the number of copies that ``plan_mix`` assigns to it."""
    packed_df = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(source_column).alias("source"),
        (word_count("text") if size is None else size).alias("size"),
        (prose_quality("text") if quality is None else quality).alias("quality"),
    )
    plan_df = plan_mix(packed_df, config, col("size"), col("quality"))
    return plan_df.select(inline(array_repeat("row", col("copies").cast("int"))))
