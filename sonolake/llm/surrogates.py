"""Pseudonymize personal data with keyed surrogates of the same type, using only DataFrame operations.

All mentions of an entity across the corpus map to the same surrogate. Surrogates are unique per entity and never
match a real entity in the corpus. Collisions are resolved over the distinct entities only.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions.columns import let
from sonolake.llm.columns import join_by_row_key, row_key, unique_column_name
from sonolake.llm.entities import (
    ALPHABETS,
    FULL_FORMS,
    GIVEN_NAME,
    GIVEN_NAMES,
    ENTITY_KINDS,
    MENTION,
    MENTION_END,
    MENTION_START,
    NAMED_PERSON,
    EntityKind,
)
from sonolake.scratch import ScratchDir

# After this many collisions, each retry lengthens the surrogate by one character, which guarantees termination.
_MAX_FORMAT_PRESERVING_DRAWS = 8


def _per_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS)
    )


def _has_identity_type(identity: str) -> Column:
    return F.col("kind").isin(
        [kind.name for kind in ENTITY_KINDS if kind.identity == identity]
    )


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _digits(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _luhn_digit(number: Column) -> Column:
    """Compute the Luhn check digit to append to a partial card number."""

    def luhn_term(char: Column, index: Column) -> Column:
        weighted = char.cast("int") * (2 - index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(_characters(F.reverse(_digits(number))), luhn_term)
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda total, value: total + value), F.lit(10)
    )


def _iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 MOD 97-10 remainder, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(iban, r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
    )


def _pattern_with_names(full_mentions: Column) -> Column:
    """Build a per-document regex matching any full form, or the given name or surname of anyone named in full."""
    people = F.regexp_extract_all(
        F.array_join(full_mentions, "\n"), F.lit(NAMED_PERSON), 1
    )
    names = F.array_distinct(
        F.flatten(F.transform(people, lambda person: F.split(person, " ")))
    )
    forms = F.concat_ws("|", F.lit(FULL_FORMS), F.sort_array(names, asc=False))
    return F.concat(F.lit(f"{MENTION_START}(?:"), forms, F.lit(f"){MENTION_END}"))


def _matches(pattern: Column) -> Column:
    return F.regexp_extract_all("text", pattern, 0)


def _with_short_mentions(full_mentions: Column) -> Column:
    """Add standalone given names and surnames, rescanning only the texts that name a person."""
    has_person_name = F.exists(
        full_mentions, lambda mention: mention.rlike(NAMED_PERSON)
    )
    return F.when(
        has_person_name, _matches(_pattern_with_names(full_mentions))
    ).otherwise(full_mentions)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention, split into head, body and tail. ``kind`` and ``value`` identify the entity."""
    matches = let(_matches(F.lit(MENTION)), _with_short_mentions)
    doc_matches = docs.select(row_key(docs).alias("row_key"), matches.alias("all"))
    mention, head, body, tail = map(F.col, ("mention", "head", "body", "tail"))
    value = F.when(_has_identity_type("digits"), _digits(body)).when(
        _has_identity_type("caseless"), F.lower(body)
    )
    kinds = (
        F.when(mention.rlike(rf"\A(?:{kind.form}|{kind.short})\z"), kind.name)
        for kind in ENTITY_KINDS
    )
    return (
        doc_matches.select(
            "row_key", F.posexplode_outer("all").alias("place", "mention")
        )
        .filter(mention.isNotNull())
        .withColumn("kind", F.coalesce(*kinds))
        .withColumn(
            "head",
            _per_kind(lambda kind: F.regexp_extract(mention, rf"\A(?:{kind.head})", 0)),
        )
        .withColumn(
            "tail",
            _per_kind(lambda kind: F.regexp_extract(mention, rf"(?:{kind.tail})\z", 0)),
        )
        .withColumn(
            "body",
            mention.substr(
                F.length(head) + 1, F.length(mention) - F.length(head) - F.length(tail)
            ),
        )
        .withColumn("value", value.otherwise(body))
    )


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))),
        256,
    )


def _draw_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), n_choices).cast("int")


def _generate_candidate(seed: Column, extra_length: int) -> Column:
    """Generate a format-preserving candidate: digits stay digits; vowels and consonants keep their class and script."""
    value, kind = F.col("value"), F.col("kind")

    def replace_octet(octet: Column, pos: Column) -> Column:
        lower_bound = F.lit([1, 10, 100])[F.length(octet) - 1]
        n_choices = F.lit([9, 90, 155])[F.length(octet) - 1]
        if extra_length:
            lower_bound = F.lit(0)
            n_choices = F.lit(256 * (1 + extra_length // _MAX_FORMAT_PRESERVING_DRAWS))
        return (lower_bound + _draw_index(seed, pos, n_choices)).cast("string")

    def scramble(is_hex: Column) -> Column:
        def replace_char(char: Column, pos: Column) -> Column:
            overrides = F.when((kind == "phone") & pos.isin(0, 3), "23456789")
            overrides = overrides.when(
                (kind == "street_address") & (pos == 0), "123456789"
            )
            overrides = overrides.when(is_hex & char.rlike("[a-f]"), "abcdef")
            alphabet = reduce(
                lambda acc, rule: acc.when(char.rlike(rule[0]), rule[1]),
                ALPHABETS,
                overrides,
            )
            return let(
                alphabet.otherwise(char),
                lambda chars: chars.substr(
                    _draw_index(seed, pos, F.length(chars)) + 1, F.lit(1)
                ),
            )

        padding = F.repeat(
            F.when(kind == "name", F.right(value, F.lit(1))).otherwise("0"),
            extra_length,
        )
        return F.array_join(
            F.transform(_characters(F.concat(value, padding)), replace_char), ""
        )

    ip_address = F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")
    return F.when(kind == "ipv4", ip_address).otherwise(
        let((kind != "name") & value.rlike("^[0-9a-f:]+$"), scramble)
    )


def assign_surrogates(entities: DataFrame, key: str, scratch: ScratchDir) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, value)``.

    On a collision, the smallest value keeps the candidate and the others retry with a new seed.
    """
    pending = scratch.keep(entities)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    assigned = []
    for attempt in count():
        seed = _hmac_sha256(key, F.concat_ws(":", F.lit(attempt), "kind", "value"))
        extra_length = max(0, attempt + 1 - _MAX_FORMAT_PRESERVING_DRAWS)
        candidates = pending.withColumn(
            "surrogate",
            let(seed, lambda bound: _generate_candidate(bound, extra_length)),
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        assigned.append(
            scratch.keep(
                available.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending = scratch.keep(
            pending.join(assigned[-1], ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].select("kind", "surrogate"))


def _given_name_mapping(key: str) -> Column:
    """Build a keyed cyclic permutation of each given-name list, so the map is one-to-one with no fixed points."""
    names, replacements = [], []
    for name_group in GIVEN_NAMES.values():
        cycle = sorted(
            name_group.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        names = names + cycle
        replacements = replacements + cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        F.split(F.lit(" ".join(names)), " "),
        F.split(F.lit(" ".join(replacements)), " "),
    )


def _render_surrogate(key: str) -> Column:
    """Format the entity's surrogate to match the mention's punctuation and letter case."""
    body = F.col("body")
    new_chars = _characters(F.col("surrogate"))
    given_name_map = _given_name_mapping(key)

    def replace_given_name(col_name: str) -> Column:
        given_name = F.regexp_extract(col_name, GIVEN_NAME, 0)
        replaced = F.replace(
            F.col(col_name), given_name, F.try_element_at(given_name_map, given_name)
        )
        return F.coalesce(F.when(F.col("kind") == "name", replaced), col_name)

    def match_case(old_char: Column, new_char: Column) -> Column:
        return F.when(old_char != F.lower(old_char), F.upper(new_char)).otherwise(
            new_char
        )

    def finalize(prefix: Column) -> Column:
        """Set the check digits of a card number or IBAN, or append the tail for other kinds.

        The original checksum offset is preserved, so valid numbers stay valid and invalid ones stay invalid.
        """
        kind = F.col("kind")
        old_prefix = F.concat("head", body)
        card_check = F.pmod(
            _luhn_digit(prefix) + F.col("tail").cast("int") - _luhn_digit(old_prefix),
            F.lit(10),
        )
        iban_check = (
            F.substring(prefix, 3, 2).cast("int")
            + _iban_remainder(old_prefix)
            - _iban_remainder(prefix)
        )
        return (
            F.when(kind == "card", F.concat(prefix, card_check.cast("string")))
            .when(
                kind == "iban",
                F.overlay(
                    prefix,
                    F.format_string("%02d", F.pmod(iban_check - 2, F.lit(97)) + 2),
                    3,
                ),
            )
            .otherwise(F.concat(prefix, replace_given_name("tail")))
        )

    punctuated = F.zip_with(
        F.split(body, r"\d"),
        new_chars,
        lambda separator, digit: F.concat_ws("", separator, digit),
    )
    formatted = F.when(_has_identity_type("digits"), punctuated).otherwise(
        F.zip_with(_characters(body), new_chars, match_case)
    )
    return let(
        F.concat(replace_given_name("head"), F.array_join(formatted, "")), finalize
    )


def replace_personal_data(docs: DataFrame, key: str, scratch: ScratchDir) -> DataFrame:
    """Pseudonymize ``text``, adding ``replacements`` (ordered ``(kind, surrogate)`` structs) and ``n_replaced``.

    ``entities.ENTITY_KINDS`` lists the detected entity kinds. A surrogate preserves the mention's length,
    punctuation, case and script, any country code, card network or key prefix, and the checksum validity of a card
    or bank account. It is lengthened only when its format has run out of unused values. A listed given name maps
    to another of the same gender and script; unlisted given names are detected only after a title. Titles and
    gendered suffixes are preserved, and a surname is the same entity with or without a given name. If a text names
    a person in full, standalone mentions of their given name or surname in that text are also replaced.

    Surrogates are deterministic for a given key and corpus. Anyone with the key can verify a guessed original
    value, and Spark query plans and event logs contain equivalent key material.

    All rows are returned. Null texts and texts without personal data are unchanged. IDs may be null, and duplicate
    rows get identical results. Matching time is proportional to the text length times the number of people named
    in it. Empty input produces empty output.
    """
    mentions = scratch.keep(_extract_mentions(docs))
    surrogates = assign_surrogates(
        mentions.select("kind", "value").filter("value != ''").distinct(), key, scratch
    )
    replacements_by_doc = (
        mentions.join(surrogates, ["kind", "value"], "left")
        .fillna({"surrogate": ""})
        .select(
            "row_key",
            F.struct("place", "kind", _render_surrogate(key).alias("surrogate")).alias(
                "replacement"
            ),
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("replacement")))
    )

    matches_col = unique_column_name(docs, "matches")
    matches = F.coalesce(F.col(matches_col), F.array())
    name_aware_split = F.split("text", _pattern_with_names(_matches(F.lit(MENTION))))
    segments = F.when(
        F.array_contains(matches["kind"], "name"), name_aware_split
    ).otherwise(F.split("text", MENTION))
    interleaved = F.zip_with(
        segments,
        matches,
        lambda segment, match: F.concat_ws("", segment, match["surrogate"]),
    )
    output_cols = {
        "text": F.when(F.size(matches) > 0, F.array_join(interleaved, "")).otherwise(
            F.col("text")
        ),
        "replacements": F.transform(matches, lambda match: match.dropFields("place")),
        "n_replaced": F.size(matches).cast("long"),
    }
    return (
        join_by_row_key(docs, replacements_by_doc, matches_col, "left")
        .withColumns(output_cols)
        .drop(matches_col)
    )
