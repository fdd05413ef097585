import pytest

from rateflow.llm import queries
from rateflow.llm.licence_texts import TEMPLATES
from rateflow.llm.licences import fit_licence_model
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text

# Synthetic notices and negative examples whose wording is not in the training data.
HELD_OUT_NOTICES = {
    "Our code is RELEASED UNDER THE MIT LICENCE, so enjoy!": ["mit"],
    "# Licensed under the Apache\n# License, Version 2.0; see the notice file.": [
        "apache"
    ],
    "(c) 2031 Example Press. All Rights Reserved": ["proprietary"],
    "The photos are licensed under CC BY-SA 3.0.\nThe maps are licensed under CC BY-NC 2.5.": [
        "cc-by-nc",
        "cc-by-sa",
    ],
    "Our data is licensed under a Creative Commons Attribution 3.0 International License": [
        "cc-by"
    ],
    "The tool is licensed under the GNU General Public License, version 2 or later.": [
        "gpl"
    ],
    "The tool is licensed under the GNU Lesser General Public License, version 2.1.": [
        "lgpl"
    ],
    "The server is licensed under the GNU Affero General Public License v3": ["agpl"],
    "He renewed his fishing license at the public office.": [],
    "MIT released a study of the rights of workers.": [],
    "We reserved all the tables under the trees.": [],
}
SAMPLE_NOTICES = {
    "Licensed under CC BY-NC": "cc-by-nc",
    "GNU General Public License": "gpl",
    "Apache License": "apache",
    "MIT License": "mit",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_text(i, 30)) for i in range(200)),
        (9, "All rights reserved."),
    ]
    return fit_licence_model(documents(spark, rows))


def licences(spark, model, texts):
    return dict(
        model.scan(documents(spark, list(enumerate(texts))))
        .select("text", "licences")
        .collect()
    )


def test_every_template_is_recognised(spark, model):
    expected = {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    assert licences(spark, model, expected) == expected


def test_distinguishes_held_out_notices_from_keyword_mentions(spark, model):
    assert licences(spark, model, HELD_OUT_NOTICES) == HELD_OUT_NOTICES


def test_prediction_with_low_template_similarity_is_not_confirmed(spark, model):
    (row,) = model.scan(
        documents(spark, [(1, "Some words.\n\nGNU Affero license")])
    ).collect()
    (finding,) = row.findings
    assert (row.licences, finding.paragraph, finding.family, finding.confirmed) == (
        [],
        1,
        "agpl",
        False,
    )
    assert 0 < finding.similarity < 0.6 and 0 < finding.probability <= 1


def test_scan_preserves_edge_case_rows_and_detects_notice_at_end_of_long_text(
    spark, model
):
    rows = [
        *make_edge_case_rows(),
        (9, f"{generate_text(5, 60_000)}.\nReleased under the MIT License."),
    ]
    result = model.scan(documents(spark, rows)).collect()
    assert to_multiset(
        (row.doc_id, row.text, row.label) for row in result
    ) == to_multiset((*row, "extra") for row in rows)
    assert [(row.doc_id, row.licences) for row in result if row.findings] == [
        (9, ["mit"])
    ]


def test_fits_model_on_empty_corpus(spark):
    model = fit_licence_model(documents(spark, []))
    assert model.scan(documents(spark, [])).count() == 0
    assert licences(spark, model, ["", "All rights reserved."]) == {
        "": [],
        "All rights reserved.": ["proprietary"],
    }


def test_licence_scan_query_detects_notices_in_sample_data(spark, sample):
    actual = dict(
        queries.licence_scan(spark, sample).select("doc_id", "licences").collect()
    )
    expected = {
        row.doc_id: sorted(
            family for notice, family in SAMPLE_NOTICES.items() if notice in row.text
        )
        for row in queries.read_table(spark, sample, "documents").collect()
    }
    assert actual == expected
    assert any(expected.values())
