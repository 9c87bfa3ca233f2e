"""Tests for license detection. The copyright holders and the custom license are fictional."""

import textwrap
from collections import Counter

from hirelake.llm.license_texts import FULL_TEXTS, LICENSE_HEADERS
from hirelake.llm.licenses import build_default_catalog, build_catalog, scan_licenses
from tests.llm.support import LONG_TEXT, EDGE_CASE_DOCS, documents
from tests.support import create_df, rows

MIT = FULL_TEXTS["MIT"]
NOTICES = "Licensed under CC BY-NC 4.0.\nreleased under the mit license"

CASES = {
    f"The MIT Licence\r\n\r\nCopyright (c) 2031 Jo Example\r\n\r\n{MIT}": ("MIT",),
    textwrap.indent(textwrap.fill(MIT.upper().replace(" AND ", " & "), 31), "// "): (
        "MIT",
    ),
    MIT.replace("sublicense", "sub-licence").replace('"', "”"): ("MIT",),
    f"© 2031 Example\nAll rights reserved.\n{FULL_TEXTS['BSD-2-Clause']}": (
        "BSD-2-Clause",
    ),
    FULL_TEXTS["BSD-3-Clause"]
    .replace("1.", "*")
    .replace("2.", "(b)"): ("BSD-3-Clause",),
    f"# tool\n#\n# {LICENSE_HEADERS['GPL-3.0']}\n#\nprint(1)": ("GPL-3.0",),
    f"{LONG_TEXT}\n{NOTICES}": ("CC-BY-NC-4.0", "MIT"),
    "Some text.\n/* SPDX-License-Identifier: Apache-2.0 */": ("Apache-2.0",),
    MIT.replace("free of charge", "for a fee"): (),
    "Not licensed under the Apache License, Version 2.0.": (),
    "Copyright 2031 Example": (),
}


def test_matches_only_complete_texts_ignoring_formatting_and_spelling_variants(cluster):
    records = [
        *enumerate(CASES),
        *EDGE_CASE_DOCS,
        (0, "The same id with another text"),
        *[(None, MIT)] * 2,
    ]
    actual = rows(scan_licenses(documents(cluster, records)), "doc_id", "licenses")
    expected = Counter(
        (doc_id, {**CASES, MIT: ("MIT",)}.get(text, ())) for doc_id, text in records
    )
    assert Counter((doc_id, tuple(licenses)) for doc_id, licenses in actual) == expected


def test_default_catalog_digests_are_unique(spark):
    assert (
        build_default_catalog(spark)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_custom_catalog_allows_duplicate_digests_and_blank_texts(spark):
    license_texts = [("House", "Use it,\nkindly."), ("Twin", "use it kindly")]
    license_texts += [("Blank", "--"), ("Missing", None)]
    catalog_df = build_catalog(
        create_df(spark, "license string, text string", license_texts)
    )
    docs_df = documents(spark, [(1, "Intro\n\nUSE IT\nKINDLY!"), (2, "")])
    matches_by_doc = dict(rows(scan_licenses(docs_df, catalog_df), "doc_id", "matches"))
    assert [(m["license"], m["scope"]) for m in matches_by_doc[1]] == [
        ("House", "paragraph"),
        ("Twin", "paragraph"),
    ]
    assert matches_by_doc[2] == []
    assert rows(scan_licenses(documents(spark, []), catalog_df)) == []
