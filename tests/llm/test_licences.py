"""Tests for licence detection, using synthetic notices based on standard licence texts."""

from tallyard.llm import queries
from tallyard.llm.licences import scan_licences
from tests.llm import corpus
from tests.llm.corpus import make_text_rows, make_texts_df
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows

BSD = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = (
    " * Its name may not be used to endorse or promote products\n derived from it."
)
ADVERTISING_CLAUSE = (
    " * All advertising materials mentioning features or use of it must say so.\n"
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software. The above copyright notice and this permission notice shall be included."""
GNU_TEMPLATE = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""
SPDX_ID_BY_NOTICE = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
CASES = [
    (BSD, "BSD-2-Clause", "permissive"),
    (BSD + ENDORSEMENT_CLAUSE, "BSD-3-Clause", "permissive"),
    (BSD + ADVERTISING_CLAUSE + ENDORSEMENT_CLAUSE, "BSD-4-Clause", "permissive"),
    (ENDORSEMENT_CLAUSE + "\n" + BSD, "BSD-2-Clause", "permissive"),
    (BSD.partition(" * 2.")[0], "LicenseRef-Unknown", "unknown"),
    (MIT, "MIT", "permissive"),
    (GNU_TEMPLATE.format("", 2), "GPL-2.0-or-later", "copyleft"),
    (GNU_TEMPLATE.format("Lesser ", 2.1), "LGPL-2.1-or-later", "copyleft"),
    ("Released under GPLv3+", "GPL-3.0-or-later", "copyleft"),
    ("Distributed under the GPL.", "GPL", "copyleft"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;",
        "MIT Apache-2.0",
        "permissive",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", "MIT", "permissive"),
    ("Name: x\nLicence: BSD-3-Clause\nSize: 3", "BSD-3-Clause", "permissive"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "MPL-2.0",
        "copyleft",
    ),
    (
        "AVAILABLE UNDER CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 3.0",
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    (
        "Licensed under CC BY 4.0 and CC BY-NC-ND 4.0.",
        "CC-BY-4.0 CC-BY-NC-ND-4.0",
        "restricted",
    ),
    ("Published under CC0 1.0. Published under CC0.", "CC0-1.0", "public_domain"),
    ("Licensed under the Example Licence 2.", "LicenseRef-Unknown", "unknown"),
    (
        "© Example. All rights\nreserved",
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", "", "none"),
    ("The GPL version 3 is longer than the MIT License.", "", "none"),
    ("Er kam mit. The driving licence was released under protest.", "", "none"),
]


def test_detects_licences_and_categories(spark):
    scanned_df = scan_licences(
        make_texts_df(spark, make_text_rows(*(case[0] for case in CASES)))
    )
    actual = {
        row.text: (" ".join(row.licences), row.category) for row in scanned_df.collect()
    }
    assert actual == {text: (licences, category) for text, licences, category in CASES}


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = corpus.make_edge_case_rows()
    long_row = (20, rows[3][1] + "\n" * 50_000 + MIT)
    documents_df = corpus.with_conflicting_columns(
        make_texts_df(spark, [*rows, long_row]), "licences"
    )
    scanned_df = scan_licences(documents_df)
    corpus.assert_conflicting_columns_preserved(scanned_df)
    expected = [(doc_id, [], [], "none") for doc_id, _ in rows]
    expected.append((20, ["MIT-GRANT", "MIT-NOTICE"], ["MIT"], "permissive"))
    assert_rows_equal(
        scanned_df.select("doc_id", "sentence_ids", "licences", "category"), expected
    )
    assert scan_licences(make_texts_df(spark, [])).collect() == []


def test_scans_sample_corpus_without_python_udfs_or_shuffle(
    spark, data_dir, corpus_duck, capsys
):
    report_df = queries.licence_scan(spark, data_dir)
    assert not any(
        node in get_physical_plan(report_df, capsys)
        for node in ("Python", "Arrow", "Exchange")
    )
    rows = corpus_duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall()
    expected = {
        doc_id: {
            spdx_id for notice, spdx_id in SPDX_ID_BY_NOTICE.items() if notice in text
        }
        for doc_id, text in rows
    }
    assert {
        doc_id: set(licences)
        for doc_id, licences in collect_sorted_rows(report_df, "doc_id", "licences")
    } == expected
