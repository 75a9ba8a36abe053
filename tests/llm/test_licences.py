import pytest

from sonolake.llm.licences import fit_licence_model, scan_licences
from sonolake.scratch import ScratchDir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    make_numbered_df,
    generate_text,
    make_row,
)

# Synthetic licence notices whose sentences are not in the classifier's training data.
NOTICES = {
    "Our toolkit ships under the permissive MIT license.": "mit",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and "
    'associated documentation files (the "Software"), to deal\n# in the Software without restriction': "mit",
    "YOU MAY USE IT AS THE APACHE LICENSE 2.0 ALLOWS": "apache",
    "Copying is covered by version 2 of the GNU General Public License.": "gpl",
    "Linking is fine, as we chose the GNU Lesser General Public License.": "lgpl",
    "The server falls under the GNU Affero General Public License v3.": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Shared on BSD-3-Clause terms.": "bsd",
    "Photo: a stranger, CC BY-NC 2.0": "cc-by-nc",
    "Text may be reused (CC BY-SA 4.0).": "cc-by-sa",
    "Figure reproduced under CC BY 4.0.": "cc-by",
    "These data are dedicated to the public domain.": "public-domain",
    "© 2031 Example Ltd. All rights reserved.": "proprietary",
}
TEXTS_WITHOUT_NOTICES = [
    "My driving license expired while the general public was waiting.",
    "Wir fahren mit dem Rad zum MIT, wo Apache läuft.",
    "Licensed under the Example Corporation Source License.",
]


@pytest.fixture(scope="module")
def model(spark):
    notice_rows = [make_row(doc_id, notice) for doc_id, notice in enumerate(NOTICES)]
    with ScratchDir(spark) as scratch:
        rows = [
            *EDGE_CASE_ROWS,
            *notice_rows,
            *(make_row(seed, generate_text(seed, 40)) for seed in range(300)),
        ]
        return fit_licence_model(make_df(spark, rows), scratch, sample_rows=300)


def test_held_out_accuracy(model):
    assert model.held_out_accuracy > 0.9


def test_detects_notice_and_reports_its_paragraph(spark, model):
    texts = [
        f"{generate_text(n, 500)}\n\n{notice}\n\n{generate_text(-n, 50)}"
        for n, notice in enumerate(NOTICES)
    ]
    results = collect_by_id(scan_licences(make_numbered_df(spark, texts), model))
    assert [results[doc_id].licences for doc_id in range(len(texts))] == [
        [family] for family in NOTICES.values()
    ]
    for doc in results.values():
        (finding,) = doc.findings
        assert (finding.paragraph, finding.family, finding.confirmed) == (
            2,
            doc.licence,
            True,
        )
        assert 0.5 <= finding.probability <= 1 and finding.template_overlap >= 0.7


def test_texts_without_known_notices_have_unknown_licence(spark, model):
    for doc in scan_licences(
        make_numbered_df(spark, EDGE_CASE_TEXTS + TEXTS_WITHOUT_NOTICES), model
    ).collect():
        assert (doc.licence, doc.licences) == ("unknown", [])


def test_lists_multiple_licences_and_excludes_unconfirmed_predictions(spark, model):
    texts = [
        "All rights reserved.\nMIT License\nAll rights reserved.",
        "Affero, a GNU by the Free Software Foundation",
    ]
    results = collect_by_id(
        scan_licences(make_numbered_df(spark, texts), model, min_probability=0.2)
    )
    assert (results[0].licences, len(results[0].findings)) == (
        ["proprietary", "mit"],
        3,
    )
    assert (
        results[1].licences,
        [finding.confirmed for finding in results[1].findings],
    ) == ([], [False])
