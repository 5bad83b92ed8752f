"""Test license detection on notices and license texts with fictional holders and works."""

import pytest

from cohortlake.llm.licenses import BUILT_IN, Catalog, Rule, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    expected_documents,
    generate_text,
)
from tests.support import get_executed_plan, records, collect_sorted

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright\n   notice."
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_NO_ENDORSEMENT = """3. Neither the name of Example Inc. nor the names of its contributors may be used to
   endorse or promote products derived from this software without prior written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software (the "Software"), to deal in the Software without restriction:"""
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in copies."
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 2.1 of the License, or
(at your option) any later version."""


def prefix_lines(*parts, mark=""):
    return "\n".join(mark + line for part in parts for line in part.split("\n"))


CASES = [
    (
        prefix_lines(BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_NO_ENDORSEMENT, mark=" * "),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        prefix_lines(
            BSD_GRANT, BSD_SOURCE, BSD_BINARY, WARRANTY_DISCLAIMER, mark="// "
        ),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (prefix_lines(BSD_GRANT, BSD_BINARY, BSD_SOURCE), [], "unknown"),
    (
        prefix_lines(BSD_GRANT, BSD_SOURCE, "Something else entirely.", BSD_BINARY),
        [],
        "unknown",
    ),
    (
        prefix_lines("(c) 2020 Someone. All rights reserved.", MIT_GRANT, MIT_NOTICE),
        ["MIT"],
        "permissive",
    ),
    (
        prefix_lines(MIT_GRANT, MIT_NOTICE, WARRANTY_DISCLAIMER, mark="# "),
        ["MIT"],
        "permissive",
    ),
    (prefix_lines(MIT_GRANT, WARRANTY_DISCLAIMER), ["MIT-0"], "permissive"),
    (GNU_NOTICE, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "SPDX-License-Identifier: GPL-2.0-or-later\nint main;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        'Licensed under the Apache License, Version 2.0 (the "License");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "junk *** junk\nLicensed under CC BY-NC 4.0.\nMore prose.",
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "Available under the Creative Commons Attribution-ShareAlike Licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "RELEASED UNDER THE MIT LICENCE. Licensed under GPLv2.",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Released under the MIT License. " * 3, ["MIT"], "permissive"),
    (
        "Copyright 2021 Someone\nAll rights reserved",
        ["All-Rights-Reserved"],
        "restricted",
    ),
    ("This text is in the public domain.", ["Public-Domain"], "public_domain"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under mitigating circumstances.", [], "unknown"),
    ("They studied at MIT and flew an Apache.", [], "none"),
    (
        f"{generate_text(1, 200_000)}.\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_corpus_df(spark, enumerate(text for text, *_ in CASES))
    return {row["doc_id"]: row for row in records(scan_licenses(docs))}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number]["licenses"], scanned[number]["category"]) == CASES[number][
        1:
    ]


def test_sentences_are_listed_in_document_order(scanned):
    assert scanned[2]["sentences"] == ["BsdGrant", "BsdBinary", "BsdSource"]


def test_rules_reference_only_known_sentences():
    referenced_sentences = {
        name.rstrip("?") for rule in BUILT_IN.rules for name in rule.sentences.split()
    }
    assert referenced_sentences <= BUILT_IN.sentences.keys()


def test_earlier_rules_consume_sentences_and_scan_avoids_shuffle(spark):
    catalog = Catalog(
        keywords=("may",),
        sentences={"Read": "you may read", "Sell": "you may sell"},
        rules=(
            Rule("Wide", "permissive", "Read Sell"),
            Rule("Narrow", "restricted", "Read"),
        ),
    )
    docs = make_corpus_df(
        spark, {1: "You may read. You may sell.", 2: "You may sell. You may read."}
    )
    result_df = scan_licenses(docs, catalog)
    assert collect_sorted(result_df, "doc_id", "licenses") == [
        (1, ["Wide"]),
        (2, ["Narrow"]),
    ]
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    expected = [(doc_id, [], "none", []) for doc_id in expected_documents(rows)]
    assert collect_sorted(scan_licenses(make_corpus_df(spark, rows))) == expected
