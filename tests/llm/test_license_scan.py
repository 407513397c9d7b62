import re

import pytest

from calibrant.llm.license_rules import CATALOG
from calibrant.llm.license_scan import scan_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_prose,
)

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice, and so on.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice, and so on.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
GNU_NOTICE_TEMPLATE = """# You can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it, subject to this:\n\n"
MIT += "The above copyright notice and this permission notice shall be included in all copies."

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        f"Copyright 2020 Someone. All rights reserved.\n{MIT}",
        ["All-Rights-Reserved", "MIT"],
        "permissive",
    ),
    ("ALL RIGHTS\nRESERVED", ["All-Rights-Reserved"], "reserved"),
    (
        'Licenced under the Apache Licence, Version 2.0 (the "Licence");',
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "share_alike",
    ),
    (
        "Distributed under GPLv2. It needs version 3 or later of the compiler.",
        ["GPL-2.0-only"],
        "share_alike",
    ),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0-or-later"], "share_alike"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "share_alike"),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "share_alike",
    ),
    ("Name: tool\nLicense: MIT\nVersion: 1", ["MIT"], "permissive"),
    (
        "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "share_alike",
    ),
    (
        "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence",
        ["CC-BY-SA-3.0"],
        "share_alike",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], None),
    (
        BSD_GRANT
        + BSD_SOURCE_CLAUSE
        + generate_prose(1, 50)
        + "\n"
        + BSD_BINARY_CLAUSE,
        [],
        None,
    ),
    (
        "This is not licensed under the MIT License. I read about the Apache License, Version 2.0.",
        [],
        None,
    ),
    (
        f"{generate_prose(2, 30_000)}\n" + "Licensed under CC BY 4.0.\n" * 50,
        ["CC-BY-4.0"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    )
    return {row.doc_id: row for row in scan_licenses(docs).collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(found, number):
    assert (found[number].licenses, found[number].category) == CASES[number][1:]


def test_edge_cases_have_no_license_and_plan_has_no_python_udf_or_shuffle(spark):
    result = scan_licenses(documents(spark, make_edge_case_rows(), clashing=True))
    assert_same_rows(
        result.collect(), [(row[0], [], None, []) for row in make_edge_case_rows()]
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))


def test_catalog_is_consistent():
    assert {sentence for rule in CATALOG.rules for sentence in rule.sentences} == set(
        CATALOG.sentences
    )
    assert all(
        any(anchor in pattern for anchor in CATALOG.anchors)
        for pattern in CATALOG.sentences.values()
    )
