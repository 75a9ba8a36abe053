import random
from collections import Counter

import pytest
import xxhash

from sonolake.llm.line_chunks import remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_df,
    make_numbered_df,
    generate_text,
    make_row,
    split_words,
)
from tests.physical import get_query_plan


def split_into_chunks(lines):
    non_blank = [i for i, line in enumerate(lines) if split_words(line)]
    hashes = [0, *(xxhash.xxh64_intdigest(lines[i].encode(), 42) for i in non_blank)]
    rolling_hashes = [
        ((curr ^ (prev << 1 | prev >> 63)) + 2**63) % 2**64
        for prev, curr in zip(hashes, hashes[1:])
    ]
    ends = [
        i
        for i in range(1, len(non_blank) - 2)
        if rolling_hashes[i - 1] > rolling_hashes[i] <= rolling_hashes[i + 1]
    ]
    bounds = [-1, *ends, len(non_blank) - 1] if len(non_blank) > 1 else []
    long_lines = [range(i, i + 1) for i in non_blank if len(split_words(lines[i])) > 50]
    return [
        range(non_blank[prev_end + 1], non_blank[end] + 1)
        for prev_end, end in zip(bounds, bounds[1:])
    ] + long_lines


def brute_force(rows):
    seen, results = set(), {}
    for doc in sorted(set(rows), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        lines, removed = (doc[1] or "").split("\n"), set()
        for chunk in split_into_chunks(lines):
            content = tuple(lines[chunk.start : chunk.stop])
            removed.update(chunk if content in seen else ())
            seen.add(content)
        results[doc] = doc[1] and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return Counter((doc[0], *results[doc]) for doc in rows)


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_matches_brute_force_despite_hash_collisions(spark, scratch, digest_bits):
    rng = random.Random(2)
    passages = [generate_text(seed, 9 * rng.randint(1, 12)) for seed in range(12)] + [
        "",
        " ",
        "same\nsame\nsame",
    ]
    passages += [
        generate_text("paragraph", n_words, per_line=n_words)
        for n_words in (50, 51, 200)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            make_row(doc_id, "\n".join(rng.choices(passages, k=4)))
            for doc_id in range(40)
        ),
    ]
    deduped_df = remove_repeated_chunks(
        make_df(spark, rows), scratch, digest_bits=digest_bits
    )
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "n_lines_removed").collect())
    ) == brute_force(rows)


def test_removes_duplicate_passage_at_any_offset_and_keeps_first_occurrence(
    spark, scratch
):
    passage = generate_text("shared", 9 * 40)
    prefixes = [generate_text(i, 9 * (i + 1)) for i in range(6)]
    texts = [f"{prefix}\n{passage}\nend {i}" for i, prefix in enumerate(prefixes)]
    deduped = collect_by_id(
        remove_repeated_chunks(
            make_numbered_df(spark, [*texts, texts[0], "one line", "one line"]), scratch
        )
    )
    assert [deduped[i].text for i in (0, 6, 7, 8)] == [
        texts[0],
        "",
        "one line",
        "one line",
    ]
    for i in range(1, 6):
        assert deduped[i].text.startswith(prefixes[i]) and deduped[i].text.endswith(
            f"end {i}"
        )
        assert deduped[i].n_lines_removed >= 30


def test_removes_duplicate_paragraph_over_fifty_words_regardless_of_context(
    spark, scratch
):
    short, long = (
        generate_text(n_words, n_words, per_line=n_words) for n_words in (50, 51)
    )
    texts = [f"top {i}\n{long}\nmiddle {i}\n{short}\nend {i}" for i in range(3)]
    deduped = collect_by_id(
        remove_repeated_chunks(make_numbered_df(spark, [*texts, texts[0]]), scratch)
    )
    assert [deduped[i].text for i in range(4)] == [
        texts[0],
        *(t.replace(f"{long}\n", "") for t in texts[1:]),
        "",
    ]
    assert [list(map(tuple, deduped[i].removed_spans)) for i in range(4)] == [
        [],
        [(1, 1)],
        [(1, 1)],
        [(0, 5)],
    ]


@pytest.mark.parametrize("crowded_copies", [1, 1000])
def test_passage_repeated_across_partitions_is_kept_only_in_first_document(
    spark, scratch, crowded_copies
):
    passage = generate_text("everywhere", 9 * 12)
    rows = [
        make_row(doc_id, f"{generate_text(doc_id, 18)}\n{passage}")
        for doc_id in range(150)
    ]
    docs = scratch.keep(make_df(spark, rows).repartition(8, "doc_id"))
    deduped_df = remove_repeated_chunks(docs, scratch, crowded_copies=crowded_copies)
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "n_lines_removed").collect())
    ) == brute_force(rows)


def test_removes_all_lines_from_large_duplicate_document(spark, scratch):
    text = "\n".join(map(str, range(200_000)))
    deduped = collect_by_id(
        remove_repeated_chunks(make_numbered_df(spark, [text, text]), scratch)
    )
    assert (deduped[0].text, deduped[1].text, deduped[1].n_lines_removed) == (
        text,
        "",
        200_000,
    )


def test_shuffles_text_column_once(spark, scratch, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = remove_repeated_chunks(
        scratch.keep(make_numbered_df(spark, [generate_text(1, 90)] * 2)), scratch
    )
    deduped_df.collect()
    assert any(
        "ReusedExchange" in line and "text#" in line
        for line in get_query_plan(deduped_df, "simple").splitlines()
    )
