"""An unpruned n-gram language model with Katz backoff (Katz, 1987), trained on the full corpus.

The model is a directory of Parquet tables: ``vocabulary``, plus ``counts`` and ``contexts`` for each order, in shards
of bounded size. Only the head (at most ``head_size`` of the most frequent n-grams per order) is broadcast.
``katz_tables`` implements the per-shard logic; this module orchestrates the Spark jobs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import (
    to_list_array,
    to_struct_array,
    slice_by_size,
    apply_text_kernel,
    segment_sums,
    iter_text_slices,
    sanitised_text,
)
from sonolake.llm.grams import (
    PACKED_BLOCK_SCHEMA,
    find_sorted,
    unpack_blocks,
    decode_varints,
    ngrams,
    encode_varints,
    tokenise,
    hash_words,
)
from sonolake.llm.katz_tables import (
    MESSAGE_SCHEMA,
    NgramOrder,
    good_turing_discounts,
    sum_costs,
)
from sonolake.operators.joins import union_all
from sonolake.scratch import ScratchDir
from sonolake.session import eager_shuffle_cleanup
from sonolake.shipping import register_module_by_value

register_module_by_value(__name__)

# Chunk size for map-side n-gram aggregation, in bytes of text or in rows.
_BLOCK_BYTES, _BLOCK_ROWS = 6 << 20, 1 << 20
# Split highest-order lookups into this many passes, so only one pass's requests are on disk at a time.
_SCORING_PASSES = 2


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``lexicon`` holds ``(hash, rank, count)`` rows for frequent words, sorted by hash."""

    n_tokens: int
    n_types: int
    vocabulary: DataFrame
    lexicon: Broadcast
    orders: list[NgramOrder]
    tables: list[DataFrame]


def _look_up_words(
    lexicon: Broadcast, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and counts. Frequent words use their rank as id; others keep their hash and get count 0."""
    lexicon_hashes, ranks, counts = lexicon.value
    indices = find_sorted(lexicon_hashes, hashes)
    return np.where(indices < 0, hashes, ranks[indices]), counts[indices]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices((batch["text"] for batch in batches), _BLOCK_BYTES):
        hashes, indices, _ = tokenise(texts)
        yield pa.record_batch({"word": hashes, "count": np.bincount(indices)})


def _emit_unigram_counts(
    order: NgramOrder, lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, _ = _look_up_words(lexicon, batch["word"].to_numpy())
        yield from order.send_counts(ids[None], batch["count"].to_numpy()).to_batches()


def _emit_ngram_counts(
    order: NgramOrder, lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_slices((batch["text"] for batch in batches), _BLOCK_BYTES):
        hashes, indices, n_tokens = tokenise(texts)
        grams = ngrams(
            _look_up_words(lexicon, hashes)[0][indices], n_tokens, order.length
        )
        yield from order.send_counts(grams, np.ones(len(indices))).to_batches()


def _map_packed_rows(
    blocks: DataFrame,
    n_columns: int,
    transform: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["n_rows"].to_numpy(), _BLOCK_ROWS):
                yield from transform(
                    unpack_blocks(batch[chunk], n_columns)
                ).to_batches()

    return blocks.mapInArrow(transform_batches, schema)


def _partition_by_shard(blocks: DataFrame, order: NgramOrder):
    """Group blocks by shard and lane (if present). The partition count is explicit, as size understates their cost."""
    n_partitions = max(
        order.shards * order.lanes // 2,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    partition_keys = [key for key in ("shard", "lane") if key in blocks.columns]
    return blocks.repartition(n_partitions, *partition_keys).groupBy(*partition_keys)


def _counts_of_counts(counts: DataFrame, ngram_length: int) -> dict[int, int]:
    """Collect the number of n-grams with each count. N tokens yield fewer than ``sqrt(2 N)`` distinct counts."""

    def build_histogram(rows: np.ndarray) -> pa.Table:
        return pa.table(
            list(np.unique(rows[-1], return_counts=True)), ["count", "grams"]
        )

    return dict(
        _map_packed_rows(
            counts, ngram_length + 1, build_histogram, "count long, grams long"
        )
        .groupBy("count")
        .sum("grams")
        .collect()
    )


def _head_threshold(counts_of_counts: Mapping[int, int], head_size: int) -> int:
    """Return the smallest count exceeded by at most ``head_size`` n-grams."""
    for count in sorted(counts_of_counts, reverse=True):
        head_size -= counts_of_counts[count]
        if head_size < 0:
            return count
    return 0


def _build_lexicon(vocabulary: DataFrame, threshold: int) -> np.ndarray:
    """Collect the frequent words sorted by hash, followed by a zero-count sentinel row for all other words."""
    frequent_words = (
        vocabulary.filter(F.col("count") > threshold).toArrow().sort_by("word")
    )
    hashes, counts = (
        np.append(frequent_words[name].to_numpy(), 0) for name in ("word", "count")
    )
    return np.stack([hashes, np.argsort(np.argsort(-counts, kind="stable")), counts])


def _collect_head_ngrams(
    order: NgramOrder, table: DataFrame, threshold: int
) -> np.ndarray:
    def select_frequent(shard: pa.Table) -> pa.Table:
        counts, probabilities, _ = order.entries(shard)
        is_frequent = counts[-1] > threshold
        return pa.table(
            {
                "cell": np.vstack(
                    [counts[:, is_frequent], probabilities[is_frequent].view(np.int64)]
                ).T.ravel()
            }
        )

    flat_values = (
        _partition_by_shard(table, order)
        .applyInArrow(select_frequent, "cell long")
        .toArrow()["cell"]
        .to_numpy()
    )
    return np.ascontiguousarray(flat_values.reshape(-1, order.length + 2).T)


def _find_skewed_contexts(
    lower_order: NgramOrder, lexicon: Broadcast, shard_tokens: int
) -> np.ndarray:
    """Return ``(*context, n_splits)`` rows for contexts that are too frequent for a single shard.

    Frequencies come from the lower order's head. The end-of-text padding context occurs once per text.
    """
    (end_token_id,), (n_texts,) = _look_up_words(lexicon, hash_words([b""]))
    contexts = np.column_stack(
        [[end_token_id] * lower_order.length + [n_texts], lower_order.head.value[:-1]]
    )
    contexts[-1] = np.minimum(
        np.ceil(4 * contexts[-1] / shard_tokens), lower_order.shards
    )
    return contexts[:, contexts[-1] > 1]


def _build_context_table(
    order: NgramOrder,
    counts: DataFrame,
    lower_order: NgramOrder | None,
    lower_table: DataFrame | None,
) -> DataFrame:
    """Compute denominators and backoff weights, using suffix probabilities from the lower order's head or shards."""
    masses = _map_packed_rows(
        counts,
        order.length + 1,
        partial(order.masses_from_head, lower_order),
        PACKED_BLOCK_SCHEMA,
    )
    if lower_order is not None:
        suffix_requests = _map_packed_rows(
            counts,
            order.length + 1,
            partial(order.send_to_suffixes, lower_order),
            PACKED_BLOCK_SCHEMA,
        )
        cogrouped = _partition_by_shard(suffix_requests, order).cogroup(
            _partition_by_shard(lower_table, order)
        )
        masses = masses.union(
            cogrouped.applyInArrow(
                lambda blocks, shard: order.masses_from_shard(
                    lower_order, blocks, shard
                ),
                PACKED_BLOCK_SCHEMA,
            )
        )
    return _partition_by_shard(masses, order).applyInArrow(
        lambda blocks: order.weigh_contexts(blocks), PACKED_BLOCK_SCHEMA
    )


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as zstd Parquet, eagerly clean up its shuffle files, and read it back."""
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_katz(
    docs: DataFrame,
    folder: str,
    order: int = 2,
    reliable_above: int = 5,
    head_size: int = 1 << 19,
    shard_tokens: int = 1 << 20,
) -> KatzModel:
    """Fit a Katz model on all n-grams in ``text`` and write its tables to the new directory ``folder``.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Null text is treated as empty, and rows are not
    deduplicated. Counts up to ``reliable_above`` get Good-Turing discounts. The mass discounted from unigrams goes
    to the unknown word, so for any context the probabilities of the known words and the unknown word sum to 1.
    With an empty corpus, every token is unknown and has probability 1. ``head_size`` and ``shard_tokens`` only
    affect performance, not results.
    """
    spark = docs.sparkSession
    broadcast = spark.sparkContext.broadcast

    texts = docs.select(sanitised_text().alias("text"))
    partial_word_counts = texts.mapInArrow(_count_words, "word long, count long")
    vocabulary = _materialise(
        partial_word_counts.groupBy("word").agg(F.sum("count").alias("count")),
        f"{folder}/vocabulary",
    )
    word_count_histogram = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
    n_tokens = sum(count * n_types for count, n_types in word_count_histogram.items())
    lexicon = broadcast(
        _build_lexicon(vocabulary, _head_threshold(word_count_histogram, head_size))
    )
    n_shards = max(
        math.ceil(n_tokens / shard_tokens), 2 * spark.sparkContext.defaultParallelism
    )

    def fit_order(
        lower_order: NgramOrder | None, lower_table: DataFrame | None
    ) -> tuple[NgramOrder, DataFrame]:
        if lower_order is None:
            current_order = NgramOrder(1, n_shards, broadcast(np.array([[n_shards]])))
            partial_counts = vocabulary.mapInArrow(
                partial(_emit_unigram_counts, current_order, lexicon),
                PACKED_BLOCK_SCHEMA,
            )
        else:
            current_order = NgramOrder(
                lower_order.length + 1,
                n_shards,
                broadcast(
                    _find_skewed_contexts(
                        lower_order, lexicon, n_tokens // n_shards + 1
                    )
                ),
            )
            partial_counts = texts.mapInArrow(
                partial(_emit_ngram_counts, current_order, lexicon), PACKED_BLOCK_SCHEMA
            )
        merged_counts = _partition_by_shard(partial_counts, current_order).applyInArrow(
            lambda blocks: current_order.sum_counts(blocks), PACKED_BLOCK_SCHEMA
        )
        counts = _materialise(
            merged_counts, f"{folder}/counts/order={current_order.length}"
        )
        count_histogram = (
            word_count_histogram
            if lower_order is None
            else _counts_of_counts(counts, current_order.length)
        )
        fitted_order = replace(
            current_order,
            discounts=good_turing_discounts(count_histogram, reliable_above),
        )
        contexts = _materialise(
            _build_context_table(fitted_order, counts, lower_order, lower_table),
            f"{folder}/contexts/order={fitted_order.length}",
        )
        table = counts.withColumn("is_context", F.lit(False)).union(
            contexts.withColumn("is_context", F.lit(True))
        )
        return (
            replace(
                fitted_order,
                head=broadcast(
                    _collect_head_ngrams(
                        fitted_order, table, _head_threshold(count_histogram, head_size)
                    )
                ),
            ),
            table,
        )

    levels = [fit_order(None, None)]
    while len(levels) < order:
        levels.append(fit_order(*levels[-1]))
    orders, tables = map(list, zip(*levels))
    return KatzModel(
        n_tokens,
        sum(word_count_histogram.values()),
        vocabulary,
        lexicon,
        orders,
        tables,
    )


def _tokenise_slices(
    lexicon: Broadcast, slices: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    for texts in slices:
        hashes, indices, n_tokens = tokenise(texts)
        ids, counts = _look_up_words(lexicon, hashes)
        tokens = ids[indices]
        text_indices = np.repeat(np.arange(len(texts)), n_tokens)
        yield to_struct_array(
            n_tokens=n_tokens,
            tokens=encode_varints(tokens, n_tokens),
            rare_words=to_list_array(
                tokens[tokens < 0], segment_sums(tokens < 0, n_tokens)
            ),
            log_counts=np.bincount(
                text_indices, (np.log10(counts + 0.5) * (counts > 0))[indices]
            ),
        )


def _emit_lookup_requests(
    order: NgramOrder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(batch["n_tokens"].to_numpy(), _BLOCK_ROWS):
            n_tokens = batch["n_tokens"][chunk].to_numpy()
            grams = ngrams(
                decode_varints(batch["tokens"][chunk]), n_tokens, order.length
            )
            yield from order.ask(
                np.repeat(batch["owner"][chunk].to_numpy(), n_tokens), grams
            ).to_batches()


def _compute_backoff_costs(
    messages_by_pass: list[DataFrame],
    orders: list[NgramOrder],
    tables: list[DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Compute costs at the highest order, recursively backing off to lower orders for unseen n-grams."""
    order = orders[-1]
    lower_order = orders[-2] if len(orders) > 1 else None
    grouped_table = _partition_by_shard(
        tables[-1].withColumn(
            "lane", F.expr(f"explode(sequence(0, {order.lanes - 1}))")
        ),
        order,
    )

    def resolve_requests(messages: DataFrame) -> DataFrame:
        grouped_messages = _partition_by_shard(
            messages.withColumn("lane", F.pmod(F.hash("parcel"), F.lit(order.lanes))),
            order,
        )
        pass_responses = grouped_messages.cogroup(grouped_table).applyInArrow(
            lambda blocks, shard: order.answer(lower_order, blocks, shard),
            MESSAGE_SCHEMA,
        )
        return _materialise(pass_responses, scratch.new_path("answers"))

    responses = union_all(map(resolve_requests, messages_by_pass))
    if lower_order is None:
        return responses
    return responses.filter("is_cost").union(
        _compute_backoff_costs(
            [responses.filter("NOT is_cost")], orders[:-1], tables[:-1], scratch
        )
    )


def score_texts(docs: DataFrame, model: KatzModel, scratch: ScratchDir) -> DataFrame:
    """Return each row's ``doc_id``, the log10 probability ``score`` of its full text, and a unigram baseline.

    ``n_tokens`` counts the words plus the end-of-text token, ``n_known`` counts the tokens seen in training, and
    ``train_tokens`` is the training corpus size N. ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``
    over the tokens, where c is the token's training count and V is the vocabulary size. All scores are finite.

    Null text is treated as empty and has one token. Rows get a surrogate id internally, so null ids and duplicate
    rows are supported. Other input columns are dropped. Empty input produces no rows.
    """
    token_schema = (
        "n_tokens long, tokens binary, rare_words array<long>, log_counts double"
    )
    tokens = apply_text_kernel(
        partial(_tokenise_slices, model.lexicon), token_schema, _BLOCK_BYTES
    )
    indexed_docs = docs.select(
        "doc_id", tokens.alias("text"), F.monotonically_increasing_id().alias("owner")
    )
    tokenised_docs = _materialise(
        indexed_docs.select("doc_id", "text.*", "owner"), scratch.new_path("tokens")
    )
    n_salt_buckets = max(
        1,
        (tokenised_docs.agg(F.sum("n_tokens")).first()[0] or 0)
        // max(model.n_tokens, _BLOCK_ROWS),
    )
    orders = [replace(order, lanes=n_salt_buckets) for order in model.orders]
    docs_by_pass = (
        tokenised_docs.filter(f"(owner div 256) % {_SCORING_PASSES} = {pass_idx}")
        for pass_idx in range(_SCORING_PASSES)
    )
    emit_requests = partial(_emit_lookup_requests, orders[-1])
    messages_by_pass = [
        pass_docs.select("owner", "n_tokens", "tokens").mapInArrow(
            emit_requests, MESSAGE_SCHEMA
        )
        for pass_docs in docs_by_pass
    ]
    costs = _compute_backoff_costs(messages_by_pass, orders, model.tables, scratch)

    rare_words = tokenised_docs.select(
        "owner", F.explode("rare_words").alias("word")
    ).join(model.vocabulary, "word", "left")
    rare_word_stats = rare_words.groupBy("owner").agg(
        F.count_if(F.isnull("count")).alias("n_unknown"),
        F.sum(F.log10(F.zeroifnull("count") + 0.5)).alias("rare_log_counts"),
    )
    scores = _partition_by_shard(costs, orders[0]).applyInArrow(
        sum_costs, "owner long, score double"
    )
    log_denominator = math.log10(model.n_tokens + 0.5 * (model.n_types + 1))
    return (
        tokenised_docs.join(scores, "owner")
        .join(rare_word_stats, "owner", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.zeroifnull("n_unknown")).alias("n_known"),
            F.lit(model.n_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_counts")
                + F.zeroifnull("rare_log_counts")
                - F.col("n_tokens") * log_denominator
            ).alias("base_score"),
            "score",
        )
    )
