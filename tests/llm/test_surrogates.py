"""Test PII replacement. All names, addresses, numbers and keys in this module are synthetic."""

import re

import pytest

from sonolake.llm.entities import GIVEN_NAMES
from sonolake.llm.surrogates import assign_surrogates, replace_personal_data
from sonolake.scratch import ScratchDir
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_numbered_df

# Maps each synthetic mention to its entity type and the regex its surrogate must match.
PII_EXAMPLES = {
    "jo.roe7@mail.example.com": (
        "email",
        r"[a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com",
    ),
    "Jo.Roe7@Mail.example.com": (
        "email",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com",
    ),
    "+1 (202) 555-0143": ("phone", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
    "202.555.0143": ("phone", r"\d{3}\.\d{3}\.\d{4}"),
    "+44 20 7946 0958": ("phone", r"\+44 \d\d \d{4} \d{4}"),
    "192.0.2.44": ("ipv4", r"[12]\d\d\.\d\.\d\.\d\d"),
    "2001:db8::8a2e:7334": ("ipv6", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{4}"),
    "00:00:5E:00:53:AF": ("mac_address", r"\d\d:\d\d:\d[A-F]:\d\d:\d\d:[A-F]{2}"),
    "GB82 WEST 1234 5698 7654 32": ("iban", r"GB\d\d WEST( \d{4}){3} \d\d"),
    "DE89370400440532013000": ("iban", r"DE\d{20}"),
    "DE88370400440532013000": ("iban", r"DE\d{20}"),
    "12 Made Up Street": ("street_address", r"[1-9]\d [A-Z][a-z]{3} [A-Z][a-z] Street"),
    "4111 1111 1111 1111": ("card", r"41\d\d( \d{4}){3}"),
    "4111111111111111": ("card", r"41\d{14}"),
    "4111111111111112": ("card", r"41\d{14}"),
    "000-12-3456": ("national_id", r"\d{3}-\d\d-\d{4}"),
    "AKIA" + "MADEUP0123456789": ("access_key", r"AKIA[A-Z]{6}\d{10}"),
    "Maria Roebuck": ("name", r"[A-Z][a-z]+ [A-Z][a-z]{6}"),
    "Mrs. Roebuck": ("name", r"Mrs\. [A-Z][a-z]{6}"),
    "Dr. John O'Doe": ("name", r"Dr\. [A-Z][a-z]+ [A-Z]'[A-Z][a-z]{2}"),
    "Иван Тестов": ("name", r"[А-Я][а-я]+ [А-Я][а-я]{3}ов"),
    "Анна Тестова": ("name", r"[А-Я][а-я]+ [А-Я][а-я]{3}ова"),
    "김영희": ("name", r"[가-힣]{3}"),
}
TEXTS_WITHOUT_PII = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2024-01-31 costs 1,234.50 at 12:30:45; see a@b, 999.1.1.1 and std::map.",
]


def is_valid_card(number):
    digits = [int(digit) for digit in reversed(number.replace(" ", ""))]
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)) % 10
        == 0
    )


def pseudonymize_texts(spark, texts, key):
    with ScratchDir(spark) as scratch:
        rows_by_id = collect_by_id(
            replace_personal_data(make_numbered_df(spark, texts), key, scratch)
        )
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(texts)}


@pytest.fixture(scope="module")
def results(spark):
    return pseudonymize_texts(
        spark,
        [
            *PII_EXAMPLES,
            *TEXTS_WITHOUT_PII,
            ", é ".join(PII_EXAMPLES),
            'token = "0a1b2c3d4e5f" ok',
        ],
        "test key",
    )


@pytest.mark.parametrize("mention", PII_EXAMPLES)
def test_surrogate_preserves_entity_type_and_format(results, mention):
    kind, pattern = PII_EXAMPLES[mention]
    row = results[mention]
    assert [tuple(replacement) for replacement in row.replacements] == [
        (kind, row.text)
    ]
    assert re.fullmatch(pattern, row.text) and row.text not in PII_EXAMPLES


def test_replaces_only_pii(results):
    assert all(
        (results[text].text, results[text].n_replaced) == (text, 0)
        for text in TEXTS_WITHOUT_PII
    )
    assert re.fullmatch(
        r'token = "(?!0a1b2c3d4e5f)(\d[a-f]){6}" ok',
        results['token = "0a1b2c3d4e5f" ok'].text,
    )


def test_surrogates_are_consistent_across_documents_and_formats(results):
    surrogates = {mention: results[mention].text for mention in PII_EXAMPLES}
    assert results[", é ".join(PII_EXAMPLES)].text == ", é ".join(surrogates.values())
    assert (
        surrogates["Jo.Roe7@Mail.example.com"].lower()
        == surrogates["jo.roe7@mail.example.com"]
    )
    assert re.sub(r"\D", "", surrogates["+1 (202) 555-0143"]) == "1" + surrogates[
        "202.555.0143"
    ].replace(".", "")
    assert (
        surrogates["4111 1111 1111 1111"].replace(" ", "")
        == surrogates["4111111111111111"]
    )
    assert is_valid_card(surrogates["4111111111111111"]) and not is_valid_card(
        surrogates["4111111111111112"]
    )
    assert (
        surrogates["Maria Roebuck"].split()[1] == surrogates["Mrs. Roebuck"].split()[1]
    )
    assert (
        surrogates["Иван Тестов"].split()[1] + "а"
        == surrogates["Анна Тестова"].split()[1]
    )


def test_surrogates_preserve_iban_checksum_validity(results):
    def compute_mod97(iban):
        return (
            int(
                "".join(
                    str(int(character, 36))
                    for character in iban[4:] + iban[:4]
                    if character != " "
                )
            )
            % 97
        )

    ibans = [mention for mention, (kind, _) in PII_EXAMPLES.items() if kind == "iban"]
    assert (
        [compute_mod97(results[iban].text) for iban in ibans]
        == list(map(compute_mod97, ibans))
        == [1, 1, 0]
    )


def test_replaces_partial_names_when_document_contains_full_name(spark):
    person_text = "Whitfield called. Maria Whitfield and Dr. Roe-Doe met; Maria's cat bit Roe-Doe in Whitfields."
    unrelated_text = "Whitfield is a village, and Maria a ship."
    actual = pseudonymize_texts(spark, [person_text, unrelated_text], "test key")
    pattern = r"(\w{9}) called\. (\w+) \1 and Dr\. (\w{3}-\w{3}) met; \2's cat bit \3 in Whitfields\."
    assert not set(re.fullmatch(pattern, actual[person_text].text).groups()) & {
        "Whitfield",
        "Maria",
        "Roe-Doe",
    }
    assert [replacement.kind for replacement in actual[person_text].replacements] == [
        "name"
    ] * 5
    assert actual[unrelated_text].text == unrelated_text


def test_given_name_surrogates_preserve_gender_and_script(results):
    given_names = {
        ("latin", "female"): results["Maria Roebuck"].text.split()[0],
        ("latin", "male"): results["Dr. John O'Doe"].text.split()[1],
        ("cyrillic", "male"): results["Иван Тестов"].text.split()[0],
        ("cyrillic", "female"): results["Анна Тестова"].text.split()[0],
        ("hangul", "female"): results["김영희"].text[1:],
    }
    assert all(
        name in GIVEN_NAMES[group].split() for group, name in given_names.items()
    )
    assert not set(given_names.values()) & {"Maria", "John", "Иван", "Анна", "영희"}


def test_surrogates_are_deterministic_per_key(spark, results):
    mention = "jo.roe7@mail.example.com"
    assert (
        pseudonymize_texts(spark, [mention], "test key")[mention].text
        == results[mention].text
    )
    assert (
        pseudonymize_texts(spark, [mention], "other key")[mention].text
        != results[mention].text
    )


def test_surrogates_are_unique_when_value_space_is_dense_or_exhausted(spark, scratch):
    entities = [
        ("ipv4", f"1.{n // 100}.{n // 10 % 10}.{n % 10}") for n in range(1000)
    ] + [("name", v) for v in "aeiou"]
    assigned = assign_surrogates(
        spark.createDataFrame(entities, "kind string, value string"), "key", scratch
    ).collect()
    assert sorted((row.kind, row.value) for row in assigned) == sorted(entities)
    assert len({(row.kind, row.surrogate) for row in assigned} - set(entities)) == len(
        entities
    )
