"""Test license detection on synthetic notices that are not among the model's templates."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from barlytics.llm import queries
from barlytics.llm.license_model import train_license_model
from barlytics.llm.licenses import count_license_families, scan_licenses
from tests.llm.corpus import count_row_values, documents, generate_text, run_sql

HELD_OUT_NOTICES = {
    "Our code is offered under the LGPL-3.0 for anyone.": "LGPL",
    "This library uses the BSD license.": "BSD",
    "// licensed under the\n// APACHE LICENSE, version 2.0 (see NOTICE)": "Apache",
    "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
    "Share it under the GNU Affero General Public License, or any later one.": "AGPL",
    "Share it under the GNU General Public License, or any later one.": "GPL",
    "Photos: CC BY-SA 4.0": "CC-BY-SA",
    "Photos: CC BY-NC 4.0": "CC-BY-NC",
    "Licensed under the Eclipse Public License 2.0.": "unknown",
    "Released under the Acme Community Agreement.": "unknown",
    "They went to MIT to study software and got a license to fly.": "none",
    "Version 3 was released to the general public, and all users may use this file.": "none",
    "It was released under pressure.": "none",
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


def test_classifies_held_out_notices_and_marks_unseen_licenses_unknown(spark, model):
    actual = scan_licenses(
        documents(spark, enumerate(HELD_OUT_NOTICES)), model
    ).collect()
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.license for row in actual))) == HELD_OUT_NOTICES
    )


MULTI_LICENSE_NOTICES = {
    "Dual licensed under the MIT License and the GNU General Public License": [
        "GPL",
        "MIT",
    ],
    "Licensed under the Apache License, the BSD License or the MIT License.": [
        "Apache",
        "BSD",
        "MIT",
    ],
    "Licensed under the GNU GPL, or under a commercial license.": [
        "GPL",
        "proprietary",
    ],
    "Copyright Example Ltd. All rights reserved. Licensed under the Apache License": [
        "Apache"
    ],
    "Copyright Example Ltd.\nAll rights reserved.\n\nRedistribution and use in source and binary"
    " forms, with or without\nmodification, are permitted provided that the following": [
        "BSD"
    ],
    "Released under the MIT License.\nOur logo: All rights reserved.": [
        "MIT",
        "proprietary",
    ],
    "Licensed under the GNU Lesser General Public License.": ["LGPL"],
}


def test_lists_all_licenses_and_ignores_leading_copyright_boilerplate(spark, model):
    actual = scan_licenses(
        documents(spark, enumerate(MULTI_LICENSE_NOTICES)), model
    ).collect()
    assert (
        dict(zip(MULTI_LICENSE_NOTICES, (row.families for row in actual)))
        == MULTI_LICENSE_NOTICES
    )


def test_sparse_classifier_matches_naive_ngram_weight_sum(model):
    def extract_ngrams(text: str) -> set[str]:
        tokens = re.findall(r"[^\W_]+", text.lower())
        return {
            " ".join(tokens[i : i + n]) for n in (1, 2, 3) for i in range(len(tokens))
        }

    def is_notice(text: str) -> bool:
        feature_ids = {
            i
            for ngram in extract_ngrams(text)
            for i in model.ngrams.find(pa.array([ngram]))[1]
        }
        odds = np.exp(
            sum((model.weights[feature_id] for feature_id in feature_ids), model.bias)
        )
        return odds[0] / odds.sum() < 0.5

    texts = [*HELD_OUT_NOTICES, *MULTI_LICENSE_NOTICES, "", generate_text(50, 1)]
    expected = [i for i, text in enumerate(texts) if is_notice(text)]
    assert model.screen(pa.array(texts)).tolist() == expected


def test_prediction_without_template_match_is_unknown(spark, model):
    docs_df = documents(spark, [(1, "This library uses the BSD license.")])
    (notice,) = scan_licenses(docs_df, model, min_resemblance=0.99).first().notices
    assert (
        notice.family == "unknown"
        and notice.probability > 0.5
        and notice.resemblance < 0.99
    )


def test_scans_every_paragraph_of_edge_case_rows(spark, model):
    long_text = "\n".join(
        [generate_text(20, 1)] * 8_000 + ["Released under the MIT License."]
    )
    two_notices = "Licensed under the zzz License.\n\nAll rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, two_notices),
        *[(4, "License: MIT")] * 2,
    ]
    scanned_df = scan_licenses(documents(spark, rows), model)
    assert [
        (*row[:3], [n.paragraph for n in row.notices]) for row in scanned_df.collect()
    ] == [
        (1, "none", [], []),
        (2, "none", [], []),
        (3, "MIT", ["MIT"], [8_000]),
        (None, "proprietary", ["proprietary", "unknown"], [0, 1]),
        *[(4, "MIT", ["MIT"], [0])] * 2,
    ]
    expected_counts = {
        ("none", 2, 2),
        ("MIT", 3, 3),
        ("proprietary", 1, 0),
        ("unknown", 1, 0),
    }
    assert (
        set(count_row_values(count_license_families(scanned_df), "*"))
        == expected_counts
    )


def test_empty_input_returns_no_rows(spark, model):
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_query_finds_exactly_the_notices_in_sample_data(spark, sample_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    table = run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pydict()
    result_df = queries.license_findings(spark, sample_dir).select("doc_id", "families")
    assert dict(result_df.collect()) == {
        doc_id: ",".join(family for family, marker in markers.items() if marker in text)
        for doc_id, text in zip(*table.values())
    }
