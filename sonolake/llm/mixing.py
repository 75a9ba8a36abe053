"""Weighted source mixing with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Each source is first repeated as many whole times as fit in its word target. The remainder is filled by a
fixed-size sample in which a document's inclusion probability ``p`` increases with its length. Documents with
``p = 1`` are always selected. The rest are ranked by ``(u / (1 - u)) / (p / (1 - p))`` for a uniform ``u``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.columns import evaluate_once
from sonolake.llm.columns import unique_column_name, text_or_empty, uniform, word_count
from sonolake.operators.numbering import number_rows
from sonolake.scratch import ScratchDir

Weights = Mapping[str | None, float] | Sequence[float]

_RANK_BITS = 40
# Number of bits resolved per pass of the radix search for a source's rank cutoff.
_DIGIT_BITS = 10


def _stratum(source: Column) -> Column:
    """Encode a source as a non-null key that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("-"))


def _with_weights(
    sources_df: DataFrame, weights: Weights, scratch: ScratchDir
) -> DataFrame:
    if isinstance(weights, Mapping):
        strata = F.array(*(_stratum(F.lit(source)) for source in weights))
        weight_map = F.map_from_arrays(
            strata, F.lit([float(weight) for weight in weights.values()])
        )
        return scratch.keep(sources_df).withColumn(
            "weight", F.zeroifnull(F.try_element_at(weight_map, "stratum"))
        )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return number_rows(sources_df, ["stratum"], "place", scratch).withColumn(
        "weight", round_robin_weight
    )


def _compute_word_targets(
    sources_df: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute word targets by water-filling, redistributing the excess from capped sources to the rest by weight."""
    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (share * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped
    target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    remaining_words = target - whole_copies * F.col("source_size")
    return sources_df.withColumns(
        {"target": target, "whole_copies": whole_copies, "missing": remaining_words}
    )


def _with_inclusion_rates(
    targets_df: DataFrame, units_df: DataFrame, length_power: float
) -> DataFrame:
    """Add the ``rate`` at which sampling with ``min(1, rate * size ** length_power)`` averages ``missing`` words.

    Assuming that all documents above a size threshold are always selected gives a lower bound on the rate, which
    is exact at the correct threshold. A source has fewer than ``sqrt(2 * source_size)`` distinct document sizes,
    so the window partitions stay small.
    """
    by_size_df = (
        units_df.groupBy("stratum", "size")
        .agg(F.sum("size").alias("words"))
        .join(targets_df, "stratum")
    )
    running_window = (
        Window.partitionBy("stratum")
        .orderBy("size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    guaranteed_words = F.col("source_size") - F.sum("words").over(running_window)
    rate = (F.col("missing") - guaranteed_words) / F.sum(
        F.col("words") * F.pow("size", length_power)
    ).over(running_window)
    rates_df = (
        by_size_df.withColumn("rate", rate)
        .groupBy("stratum")
        .agg(F.max("rate").alias("rate"))
    )
    return targets_df.join(rates_df, "stratum", "left").fillna({"rate": 0.0})


def _inclusion_probability(size: Column, rate: Column, length_power: float) -> Column:
    return F.when(
        (size > 0) & (rate > 0), F.least(F.lit(1.0), rate * F.pow(size, length_power))
    ).otherwise(0.0)


def _pareto_rank(draw: Column, inclusion_prob: Column) -> Column:
    """Encode the ratio ``q`` of random odds to inclusion odds as an order-preserving fixed-point ``q / (1 + q)``."""
    numerator = draw * (1 - inclusion_prob)
    normalised_rank = numerator / (numerator + (1 - draw) * inclusion_prob)
    return F.floor(normalised_rank * float((1 << _RANK_BITS) - 1))


def _compute_rank_cutoffs(
    plan_df: DataFrame, units_df: DataFrame, length_power: float, scratch: ScratchDir
) -> DataFrame:
    """Find each source's rank ``cutoff`` such that the word count of all lower ranks is closest to ``missing``.

    Uses radix selection over word-count histograms, so no source is ever sorted or collected into a single task.
    """
    rank = _pareto_rank(
        F.col("draw"),
        _inclusion_probability(F.col("size"), F.col("rate"), length_power),
    )
    preceding_window = (
        Window.partitionBy("stratum")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    search_df = plan_df.select("stratum", "rate", "missing", F.lit(0).alias("prefix"))
    for shift in reversed(range(0, _RANK_BITS, _DIGIT_BITS)):
        candidates_df = units_df.join(search_df, "stratum").filter(
            F.shiftright(rank, shift + _DIGIT_BITS) == F.col("prefix")
        )
        by_prefix = candidates_df.groupBy(
            "stratum", "rate", "missing", F.shiftright(rank, shift).alias("prefix")
        )
        search_df = scratch.keep(
            by_prefix.agg(F.sum("size").alias("words"))
            .withColumn(
                "missing",
                F.col("missing") - F.zeroifnull(F.sum("words").over(preceding_window)),
            )
            .filter("0 < missing AND missing <= words")
        )
    return search_df.selectExpr(
        "stratum", "prefix + int(2 * missing >= words) AS cutoff"
    )


def mix_sources(
    docs: DataFrame,
    scratch: ScratchDir,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's number of ``copies`` in the mix and the words it contributes (``taken``).

    ``weights`` is either a mapping keyed by ``source``, where unlisted sources get weight 0, or a sequence assigned
    round-robin to sources in code point order. The weights split a budget of ``share`` times the total word count.
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A
    source's selected word count is within half a document of its target. Sampling probability is proportional to
    ``size ** length_power``; a power of 0 samples uniformly within each source.

    Also adds the document's ``size`` in words, its source's ``source_size`` and ``target``, and the ``inclusion``
    probability of one extra sampled copy. Random draws depend only on the seed, id and text, so results are
    deterministic.

    A null source is treated as its own source and sorts last. Texts that are null or have no words get size 0 and
    no copies; long texts are never truncated. Null ids are allowed. Duplicate rows are each counted but share a
    rank, and rows with equal rank are sampled together as one document. Empty input returns an empty DataFrame.
    """
    sampling_unit = F.struct(
        _stratum(F.col("source")).alias("stratum"),
        word_count(text_or_empty()).alias("size"),
        uniform(F.lit(seed), F.col("doc_id"), F.col("text")).alias("draw"),
    )
    units_df = scratch.keep(docs.select(sampling_unit.alias("unit")).select("unit.*"))
    sources_df = units_df.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    targets_df = _compute_word_targets(
        _with_weights(sources_df, weights, scratch), share, max_copies
    )
    nonempty_df = units_df.filter("size > 0")
    plan_df = scratch.keep(_with_inclusion_rates(targets_df, nonempty_df, length_power))
    plan_df = scratch.keep(
        plan_df.join(
            _compute_rank_cutoffs(plan_df, nonempty_df, length_power, scratch),
            "stratum",
            "left",
        )
    )

    unit_col = unique_column_name(docs, "unit")
    plan_col = unique_column_name(docs, "plan")
    unit = F.col(unit_col)
    source_plan = F.col(plan_col)
    joined_df = docs.join(
        plan_df.select(F.struct("*").alias(plan_col)),
        _stratum(F.col("source")) == source_plan["stratum"],
    )
    inclusion_prob = _inclusion_probability(
        unit["size"], source_plan["rate"], length_power
    )
    is_sampled = _pareto_rank(unit["draw"], inclusion_prob) < F.zeroifnull(
        source_plan["cutoff"]
    )
    copies = (
        F.when(unit["size"] > 0, source_plan["whole_copies"] + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    output_columns = {
        "size": unit["size"],
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "inclusion": inclusion_prob,
        "copies": copies,
        "taken": copies * unit["size"],
    }
    return (
        joined_df.withColumn(unit_col, evaluate_once(sampling_unit))
        .withColumns(output_columns)
        .drop(unit_col, plan_col)
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Expand the output of ``mix_sources`` by repeating each row ``copies`` times."""
    copy_col = unique_column_name(mixed_df, "copy")
    return mixed_df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy_col)
