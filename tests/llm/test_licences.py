"""Tests for licence detection on notices outside the training data."""

from __future__ import annotations

import re

from payflow.llm import queries
from tests.llm.corpus import generate_text
from tests.support import collect_rows

# Synthetic notices; none appears in the training templates.
UNSEEN_NOTICE_LICENCES = {
    "Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This project is released under the MIT licence, see the file beside it.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code is licensed under the Apache License 2.0": "Apache",
    "Our library is distributed under the terms of the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "This plugin is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "Photo by A. Person, licensed under CC BY-SA 4.0": "CC-BY-SA",
    "The data is released under CC BY 4.0 by its makers.": "CC-BY",
    "Slides licensed under CC BY-NC-SA 4.0!": "CC-BY-NC",
    "# Released under the BSD 3-Clause License (see COPYING)": "BSD",
    "The tool is licensed under the Mozilla Public License 2.0": "MPL",
    "This picture has been dedicated to the public domain.": "public-domain",
    f"{generate_text(1, 3000)} Released under the MIT License. {generate_text(2, 3000)}": "MIT",
    "Licensed under the Zope Public License, version 2.": None,
    "Released under the Imaginary Widget License.": None,
    "He lost his driving licence and all his rights.": None,
    "MIT released a study of the general public.": None,
    "The table is reserved for all of us.": None,
    "Call 2.0.4.0 or 3 2 1.": None,
    generate_text(3): None,
}
STORED_NOTICE_LICENCES = {
    "GNU General": "GPL",
    "All rights": "proprietary",
    "MIT License": "MIT",
    "CC BY-NC": "CC-BY-NC",
    "Apache License": "Apache",
}


def test_classifies_unseen_notices_without_false_positives(licence_model, documents):
    actual = dict(
        collect_rows(
            licence_model.with_licences(documents(UNSEEN_NOTICE_LICENCES)),
            "text",
            "licences",
        )
    )
    assert actual == {
        text: [family] if family else []
        for text, family in UNSEEN_NOTICE_LICENCES.items()
    }


def test_locates_notices_and_leaves_ambiguous_ones_unconfirmed(
    licence_model, documents
):
    lines = [generate_text(1), "All rights reserved.", "", "My Apache license arrived."]
    text = "\n".join([*lines, "Licensed under the MIT."])
    result_df = licence_model.with_licences(documents([text]))
    ((notices, licences),) = collect_rows(result_df, "notices", "licences")
    actual = [
        (notice["paragraph"], notice["family"], notice["confirmed"])
        for notice in notices
    ]
    assert actual == [(1, "proprietary", True), (3, "Apache", False), (4, "MIT", True)]
    assert licences == ["MIT", "proprietary"]


def test_prose_with_licence_keywords_is_not_flagged(licence_model, documents):
    text = (
        "The general said that any person may use the free program, and that the public had a "
        "right to all files. Work on version 2 began in the international office, under conditions "
        "that no source would form a view on. A copy of the text was published without permission."
    )
    assert collect_rows(licence_model.with_licences(documents([text])), "notices") == [
        ([],)
    ]


def test_detects_all_stored_notices_without_python_udfs(
    spark, data_root, licence_model
):
    docs_df = queries.read_table(spark, data_root / "sf0.01", "documents")
    result_df = licence_model.with_licences(docs_df)
    for text, licences in collect_rows(result_df, "text", "licences"):
        assert licences == sorted(
            family
            for phrase, family in STORED_NOTICE_LICENCES.items()
            if phrase in text
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)
