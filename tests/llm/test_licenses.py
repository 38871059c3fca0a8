"""Tests for licence detection on commonly worded notices. The copyright holders are fictional."""

import re

from quayside.llm import jobs
from quayside.llm.license_rules import LicenseRule
from quayside.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, get_executed_plan

BSD_PREAMBLE = """/* Copyright (c) 2020 Jo Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither name may be used to endorse or promote products derived from this software.\n"
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the
Software without restriction, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation, either version {} of the
# License, or (at your option) any later version."""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. Unless required by applicable law, software distributed under the License is
distributed on an "AS IS" BASIS. See the License for the specific language governing permissions."""

NOTICES = {
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: (["Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    APACHE_NOTICE: (["Apache-2.0"], "permissive"),
    GNU_NOTICE_TEMPLATE.format("", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+ OR MIT\nint or isc;": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "Dual licenced under the MIT licence or the AGPLv3": (
        ["MIT", "AGPL-3.0-only"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "© 2021 Jo Example, ALL  RIGHTS\nRESERVED": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "All rights reserved. Released under the MIT License.\n"
    * 3000: (["MIT"], "permissive"),
    "Released under the Example Community License.": (["Unknown"], "unknown"),
    "The map is in the public domain.": (["Public-Domain"], "public_domain"),
    EDGE_CASE_TEXTS[-1]
    + " words without a stop\nLicense: CC0": (["CC0-1.0"], "public_domain"),
    "The code is provided under GPLv2.": (["GPL-2.0-only"], "copyleft"),
    "Use of this file is governed by the MPL 1.1.": (["MPL-1.1"], "weak_copyleft"),
    "The photo is subject to the terms of CC BY-ND 4.0.": (
        ["CC-BY-ND-4.0"],
        "restricted",
    ),
    "You may copy the text and modify it under the GFDL.": (["GFDL"], "copyleft"),
    "// SPDX-License-Identifier: MIT-0 OR 0BSD OR EPL-1.0": (
        ["MIT-0", "0BSD", "EPL-1.0"],
        "weak_copyleft",
    ),
    "Map data is available under the Open Database License.": (
        ["ODbL-1.0"],
        "copyleft",
    ),
    "This is not licensed under the GPL.": ([], "none"),
    "This file is not governed by the GPL, and not subject to the terms of the MPL 2.0.": (
        [],
        "none",
    ),
    "They studied at MIT, lost their driving licence, and discussed the Apache License 2.0.": (
        [],
        "none",
    ),
}
CORPUS_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_detects_license_notices_and_ignores_incidental_mentions(spark):
    rows = scan_licenses(documents(spark, NOTICES.keys())).collect()
    assert [(row.licenses, row.category) for row in rows] == list(NOTICES.values())
    assert rows[0].sentences == [
        "copyright",
        "rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
    ]


def test_first_matching_rule_takes_precedence(spark):
    short_rule = LicenseRule("Short", "permissive", "bsd_permission bsd_source")
    long_rule = LicenseRule(
        "Long", "copyleft", "bsd_permission bsd_advertising? bsd_source bsd_binary"
    )
    docs = documents(spark, [BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE])
    assert [
        scan_licenses(docs, rules).first().licenses
        for rules in ([short_rule, long_rule], [long_rule, short_rule])
    ] == [
        ["Short"],
        ["Long"],
    ]


def test_scans_corpus_without_python_udfs_or_shuffles(spark, medium, texts):
    result = jobs.document_licenses(spark, medium.folder)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(result))
    expected = [
        (
            doc_id,
            [
                license_id
                for notice, license_id in CORPUS_NOTICES.items()
                if notice in text
            ],
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.select("doc_id", "licenses"), expected)


def test_handles_edge_cases_and_empty_input(spark):
    assert_same_rows(
        scan_licenses(make_edge_case_documents(spark)),
        [(row[0], [], [], "none") for row in make_edge_case_rows()],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
