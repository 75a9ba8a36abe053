from collections import Counter

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, collect_by_id, make_df, generate_text, make_row


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, scratch, tmp_path
):
    languages = list(SYLLABLES) * 20
    clean_rows = [
        make_row(doc_id, generate_text(doc_id, 120, lang), lang, lang)
        for doc_id, lang in enumerate(languages)
    ]
    one_line = generate_text("one line", 3000, per_line=3000)
    passage = generate_text("passage", 400)
    dirty_rows = [
        make_row(100, "12345 !!!"),
        make_row(101, None),
        make_row(102, clean_rows[0][1]),
        make_row(103, one_line),
        make_row(104, one_line + " kalo"),
        make_row(105, f"{generate_text('first', 200)}\n{passage}"),
        make_row(106, f"{generate_text('second', 200)}\n{passage}"),
    ]
    make_df(spark, clean_rows + dirty_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs, outputs = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, str(tmp_path)))
        outputs.append(docs)
    lang_filtered, chunk_deduped, near_deduped = map(collect_by_id, outputs[:3])
    assert set(lang_filtered) == {*range(60), 102, 103, 104, 105, 106}
    assert set(lang_filtered) - set(chunk_deduped) == {102} and set(
        chunk_deduped
    ) - set(near_deduped) == {104}
    assert (
        chunk_deduped[105] == lang_filtered[105]
        and len(chunk_deduped[106].text)
        == chunk_deduped[106].n_chars
        < lang_filtered[106].n_chars / 2
    )
    assert all(tuple(near_deduped[doc[0]]) == doc for doc in clean_rows)

    copies = Counter(doc.doc_id for doc in docs.collect())
    assert set(copies.values()) == {1, 2} and set(copies) <= set(near_deduped)
    tokenised = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(doc.doc_id for doc in tokenised) == copies
    assert all(len(doc.packed_ids) == 4 * doc.n_tokens for doc in tokenised)
