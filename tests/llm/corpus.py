"""Small test corpora. All texts are synthetic."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ra", "so", "ti"],
    "bb": ["sch", "ber", "ung", "ach", "zü", "keit", "ver", "öl"],
    "cc": ["да", "не", "ко", "ли", "ру", "ша", "зо", "вы"],
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words, lang="aa", per_line=9):
    """Generate seeded random words of one to four syllables, with ``per_line`` words per line."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def make_row(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def make_numbered_df(spark, texts):
    return make_df(spark, [make_row(doc_id, text) for doc_id, text in enumerate(texts)])


def collect_by_id(result):
    return {row.doc_id: row for row in result.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "12 34 !!",
    "  two  spaces \n\n and\ttabs \x00 \x1c <s> ▁ 😀 𠀀 ÉCOLE İ x y ",
    "again " * 700,
    "x" * 30_000,
    generate_text("long", 30_000),
]

# Covers nulls in every column, duplicate rows, duplicate texts, and distinct rows sharing a doc_id.
EDGE_CASE_ROWS = [
    *(make_row(900 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None, None, None, None),
    make_row(None, generate_text("no id", 80)),
    make_row(None, generate_text("no id either", 80)),
    make_row(-5, generate_text("no labels", 80), None, None),
    *[make_row(950, generate_text("equal rows", 80))] * 2,
    make_row(951, generate_text("equal rows", 80)),
    make_row(952, generate_text("one id", 80)),
    make_row(952, generate_text("two texts", 80)),
]
