import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_clashes,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.licence_model import tokenize_paragraphs
from wickline.llm.licence_texts import FAMILIES, GRANT_TEMPLATES, MENTION_TEMPLATES
from wickline.llm.licences import sample_prose, scan_licences, train_scanner
from wickline.llm.words import flatten

# Synthetic notices and hard negatives, none of which appear in the classifier's training data.
HELD_OUT_NOTICES = {
    "This library is released under the MIT license, see the file COPYING.": "MIT",
    "// Copyright 2021 Nobody Ltd. Licensed under the Apache License 2.0": "Apache",
    "Our firmware is distributed under the GNU General Public License v2.0 only.": "GPL",
    "The bindings are licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "# SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Photos on this page are published under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC-ND 3.0.": "CC-BY-NC-ND",
    "The dataset is released under CC BY 4.0, so cite us.": "CC-BY",
    "Icons: released under CC0.": "public-domain",
    "(c) 1999 Nobody Press. ALL RIGHTS RESERVED": "all-rights-reserved",
    "Use of this code is governed by a BSD-style license that can be found in the LICENSE file.": "BSD",
    "He was released under supervision and lost his license.": "unknown",
    "Wir fahren mit dem Zug.": "unknown",
    "Licensed under the Frobnitz Community License.": "unknown",
    "The general public may visit the Apache exhibition.": "unknown",
    "I wonder why anybody likes the MIT License.": "unknown",
}


@pytest.fixture(scope="module")
def scanner():
    return train_scanner()


def test_classifies_held_out_notices(spark, scanner):
    actual = {
        row.text: row.licence
        for row in scan_licences(
            documents(spark, list(HELD_OUT_NOTICES)), scanner
        ).collect()
    }
    assert actual == HELD_OUT_NOTICES
    assert scanner.classifier.unseen_wording_accuracy > 0.85


def test_accuracy_on_new_paragraphs_from_known_templates(scanner):
    rng = random.Random(5)
    labelled_names = [
        (name, label) for label, family in FAMILIES.items() for name in family.names
    ]
    cases = [
        (grant.format(name), label)
        for name, label in labelled_names
        for grant in GRANT_TEMPLATES
    ]
    cases += [
        (mention.format(name), "unknown")
        for name, _ in labelled_names
        for mention in MENTION_TEMPLATES
    ]
    paragraphs = pa.array(
        [
            f"{generate_prose(rng, 20)}. {text} {generate_prose(rng, 20)}"
            for text, _ in cases
        ]
    )
    predicted = scanner.classifier.probabilities(
        tokenize_paragraphs(*flatten(paragraphs))
    ).argmax(axis=1)
    assert (
        np.mean(
            [
                scanner.classifier.classes[index] == label
                for index, (_, label) in zip(predicted, cases)
            ]
        )
        > 0.95
    )


def test_unknown_class_probabilities_have_low_brier_score(scanner):
    probabilities = scanner.classifier.probabilities(
        tokenize_paragraphs(*flatten(pa.array(list(HELD_OUT_NOTICES))))
    )
    is_unknown = np.array([family == "unknown" for family in HELD_OUT_NOTICES.values()])
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and np.mean((probabilities[:, 0] - is_unknown) ** 2) < 0.08
    )


def test_prediction_without_template_match_is_not_confirmed(spark, scanner):
    fragment = FAMILIES["MIT"].passages[0][:170]
    row = scan_licences(documents(spark, [fragment]), scanner).first()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MIT", False)
    ] and row.licence == "unknown"


def test_detects_wrapped_notices_at_end_of_long_text(spark, scanner):
    notice = textwrap.fill(
        FAMILIES["MIT"].passages[0], 72, initial_indent="# ", subsequent_indent="# "
    )
    text = f"{generate_prose(random.Random(0), 200_000)}.\n\n{notice}\n\nAll rights reserved."
    row = scan_licences(documents(spark, [text]), scanner).first()
    assert (row.families, row.n_paragraphs) == (["MIT", "all-rights-reserved"], 3)
    assert (
        text.encode()[row.findings[0].start : row.findings[0].end].decode().strip()
        == notice
    )


def test_edge_case_rows_are_classified_as_unknown(spark, scanner):
    df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    )
    rows = collect_rows(scan_licences(df, scanner))
    assert [(row["licence"], row["findings"]) for row in rows] == [
        ("unknown", [])
    ] * len(rows)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(map(keeps_clashes, rows))
    assert (
        scan_licences(documents(spark, []), scanner).collect()
        == sample_prose(documents(spark, []))
        == []
    )
    assert len(sample_prose(df, rows=4)) <= 4


def test_job_finds_all_licences_without_false_positives(spark, large_tables):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights",
    }
    expected = {
        row["doc_id"]: [
            family for family, marker in markers.items() if marker in row["text"]
        ]
        for row in read_parquet_rows(large_tables, "documents")
    }
    assert (
        dict(
            jobs.licence_scan(spark, large_tables)
            .select("doc_id", "families")
            .collect()
        )
        == expected
    )
