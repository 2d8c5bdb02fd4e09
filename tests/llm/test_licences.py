"""Tests for the licence classifier."""

import math
import re
from itertools import pairwise
from pathlib import Path

import pytest

from shiftdesk.llm import queries
from shiftdesk.llm.licences import scan_licences, train_licence_model
from tests.llm.corpora import documents, make_random_text, load_sample_documents
from tests.support.frames import lookup, collect_sorted_rows

# Synthetic held-out notices. Only the bare "License:" field is also a training template.
HELD_OUT_LICENCES = {
    "This project is released under the terms of the MIT license; see COPYING.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License');\n# you may not use this file": "Apache",
    "Our code is distributed under the GNU General Public License, version 2.": "GPL",
    "The library is available under the GNU Lesser General Public License.": "LGPL",
    "THE SERVER IS LICENSED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Photo by a reader, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "These notes are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "All figures are licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2024 Example Press. All Rights Reserved": "proprietary",
    "License: MIT": "MIT",
    "license: GPLv2 or later": "GPL",
    "// Use of this file is governed by a BSD-style\n// license that can be found in the LICENSE file.": "BSD",
    "This file is NOT licensed under the MIT License.": "unknown",
    "Unlike the GNU General Public License, our code is released under the MIT License.": "MIT",
    "Yesterday we discussed the GNU General Public License in class.": "unknown",
    "Licensed under the Willow Fair Use License, Version 2.0.": "unknown",
    "Released under the Quarry License.": "unknown",
    "Er fährt mit dem Rad und mit der Bahn.": "unknown",
    "She lost her fishing license, and the public reserved judgement.": "unknown",
    "The Apache helicopter landed near MIT.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_licence_model(queries.read_table(spark, data_dir, "documents"))


def test_classifies_held_out_notices_and_labels_other_licences_unknown(model):
    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, 30)}.\n{text}\n\n{make_random_text(doc_id, 9)}",
        )
        for doc_id, text in enumerate(HELD_OUT_LICENCES)
    ]
    predictions = collect_sorted_rows(
        scan_licences(documents(rows), model), "doc_id", "family"
    )
    assert (
        dict(zip(HELD_OUT_LICENCES, (family for _, family in predictions)))
        == HELD_OUT_LICENCES
    )


def test_classifies_full_licence_texts_ignoring_mentions_of_other_licences(model):
    families = {
        "Apache": "Apache",
        "BSD": "BSD",
        "CC0": "public-domain",
        "GPL": "GPL",
        "LGPL": "LGPL",
        "MPL": "MPL",
    }
    families |= {"Artistic": "unknown", "GFDL": "unknown"}
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if file.name.split("-")[0] in families
    ]
    if not files:
        pytest.skip("This system keeps no copies of the common licences.")
    predictions = collect_sorted_rows(
        scan_licences(documents(enumerate(map(Path.read_text, files))), model),
        "doc_id",
        "family",
    )
    assert {files[doc_id].name: family for doc_id, family in predictions} == {
        file.name: families[file.name.split("-")[0]] for file in files
    }


def test_dual_licence_reports_both_families(model):
    docs_df = documents(
        [
            (
                1,
                "Licensed under either the Apache License, Version 2.0 or the MIT license, at your option.",
            )
        ]
    )
    assert collect_sorted_rows(scan_licences(docs_df, model), "families") == [
        (["Apache", "MIT"],)
    ]


def test_probabilities_match_reference_softmax_and_are_high_on_held_out_notices(model):
    def compute_probability(text, family):
        words = re.findall(r"[^\W_]+", text.lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & model.weights.keys()
        logits = [
            sum(terms)
            for terms in zip(model.intercepts, *map(model.weights.get, ngrams))
        ]
        logits[0] += model.unknown_offset
        exp_logits = [math.exp(logit / model.temperature) for logit in logits]
        return exp_logits[model.classes.index(family)] / sum(exp_logits)

    examples = [
        pair
        for pair in HELD_OUT_LICENCES.items()
        if pair[1] != "unknown" and not pair[0].startswith("Unlike")
    ]
    probabilities = lookup(
        scan_licences(documents(enumerate(dict(examples))), model),
        "doc_id",
        "probability",
    )
    assert list(probabilities.values()) == pytest.approx(
        [compute_probability(*pair) for pair in examples], abs=1e-5
    )
    assert sum(probabilities.values()) / len(probabilities) > 0.9


def test_prediction_without_template_match_is_unconfirmed(model):
    docs_df = documents(
        [
            (1, "Released under the MIT License."),
            (2, "This project is released under the MIT license"),
        ]
    )
    assert (
        collect_sorted_rows(scan_licences(docs_df, model), "family", "template_match")
        == [("MIT", 1.0)] * 2
    )
    assert (
        collect_sorted_rows(
            scan_licences(docs_df, model, min_match=1.1), "family", "n_unconfirmed"
        )
        == [("unknown", 1)] * 2
    )


def test_handles_edge_case_rows(model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (None, notice),
        (4, f"{make_random_text(1, 100_000)} {notice}"),
    ]
    rows.append((5, f"All rights reserved.\n{notice}"))
    predictions = collect_sorted_rows(
        scan_licences(documents(rows), model), "doc_id", "families", "probability"
    )
    assert [row[1] for row in predictions] == [
        ["MIT"],
        [],
        [],
        ["MIT"],
        ["MIT"],
        ["MIT"],
        ["MIT", "proprietary"],
    ]
    assert predictions[0][2] == predictions[3][2] > 0.9
    assert collect_sorted_rows(scan_licences(documents([]), model)) == []


def test_trains_custom_families_on_empty_corpus():
    custom_templates = {
        "house": ["For use inside the house only."],
        "open": ["Anyone may share this freely."],
    }
    docs_df = documents(
        [
            (1, "FOR USE INSIDE THE HOUSE ONLY"),
            (2, "So anyone may share this freely"),
            (3, "A house."),
        ]
    )
    result_df = scan_licences(
        docs_df, train_licence_model(documents([]), custom_templates)
    )
    assert lookup(result_df, "doc_id", "family") == {
        1: "house",
        2: "open",
        3: "unknown",
    }


def test_classifies_sample_data_without_python_udfs(spark, data_dir, model):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "BY-NC": "CC-BY-NC",
        "reserved": "proprietary",
    }
    result_df = scan_licences(queries.read_table(spark, data_dir, "documents"), model)
    assert lookup(result_df, "doc_id", "families") == {
        doc_id: sorted(
            family
            for keyword, family in family_by_keyword.items()
            if keyword in (text or "")
        )
        for doc_id, text in load_sample_documents(data_dir)
    }
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
