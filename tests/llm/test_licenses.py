"""Licence scanning tests using abridged public licence texts with fictional copyright holders."""

from studbook.llm.license_scan import filter_by_license, scan_licenses
from studbook.llm.queries import read_documents, stated_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_numbered_documents,
    with_clashing_columns,
)

BSD = [
    "Copyright (c) 2020 Example Kennels. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of the holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE '
    "DISCLAIMED.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms "
    "of the GNU {}General Public License as published by\n# the Free Software Foundation; {}."
)
RESERVED = "LicenseRef-All-Rights-Reserved"

CASES = {
    "\n * ".join(BSD): ["BSD-3-Clause"],
    "\n * ".join(BSD[:4] + BSD[5:]): ["BSD-2-Clause"],
    " ".join(reversed(BSD[2:])): [],
    " ".join(MIT): ["MIT"],
    " Dogs bark. ".join(MIT): ["MIT"],
    " ".join(MIT[::2]): ["MIT-0"],
    " ".join([*MIT[:2], "No permission is given to cats.", MIT[2]]): [
        "LicenseRef-MIT-Modified"
    ],
    GNU.format("", "either version 2, or (at your option) any later version"): [
        "GPL-2.0-or-later"
    ],
    GNU.format("Lesser ", "version 2.1 of the License"): ["LGPL-2.1-only"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "Released under GPLv3": ["GPL-3.0-only"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licenced under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 licence.": [
        "CC-BY-NC-SA-4.0"
    ],
    "Licensed under CC BY 4.0\nWords | released under the MIT licence": [
        "CC-BY-4.0",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["MIT", "GPL-3.0-only"],
    "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT-0": [
        "GPL-2.0-or-later",
        "MIT-0",
    ],
    "Available under the ISC, LGPL-2.1 or MIT licences.": [
        "ISC",
        "LGPL-2.1-only",
        "MIT",
    ],
    "Licensed under either of Apache License, Version 2.0 or MIT license.": [
        "Apache-2.0",
        "MIT",
    ],
    "Licensed under the Apache License 2.0 by people at MIT.": ["Apache-2.0"],
    "Licensed under the MIT license: https://example.org/mit-license": ["MIT"],
    "Licensed under MIT" + " license or" * 20_000 + " only" * 20_000: ["MIT"],
    '{"name": "kennel", "license": "BSD-3-Clause"}': ["BSD-3-Clause"],
    "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0-only"],
    "Apache License\n   Version 2.0, January 2004": ["Apache-2.0"],
    "Released under the Example Kennels Public Licence.": ["LicenseRef-Unknown"],
    "SPDX-License-Identifier: Kennel-1.0": ["LicenseRef-Unknown"],
    "Released under the GPL.": ["LicenseRef-Unknown"],
    'Software distributed under the License is distributed on an "AS IS" BASIS.': [],
    "The gas is released under pressure.": [],
    "This page is not licensed under the MIT, ISC or Zlib licences.": [],
    "This page is not licensed under the MIT License.": [],
    "She studied at MIT and has a driving licence.": [],
    "ALL RIGHTS RESERVED. All rights reserved.": [RESERVED],
    "Dogs bark. " * 100_000
    + "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "": [],
    None: [],
}


def test_detects_licenses_by_sentence_order(spark):
    actual = collect_sorted_rows(
        scan_licenses(make_numbered_documents(spark, CASES)), "doc_id", "licenses"
    )
    assert actual == list(enumerate(CASES.values()))


def test_reports_unknown_legal_sentences(spark):
    docs = make_numbered_documents(
        spark, [f"{MIT[0]} Dogs bark. Use needs a dog licence. {MIT[2]}"]
    )
    assert scan_licenses(docs).first().sentence_ids == ["mit_grant", "unknown", "as_is"]


def test_filter_keeps_only_allowed_licenses(spark):
    texts = [
        " ".join(MIT),
        "Dogs bark.",
        " ".join([*MIT, "Licensed under CC BY-NC 4.0."]),
    ]
    scanned = scan_licenses(make_numbered_documents(spark, texts))
    assert collect_sorted_rows(filter_by_license(scanned, ["MIT"]), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_license(scanned, ["MIT"], keep_unmarked=False), "doc_id"
    ) == [(0,)]


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(
        make_documents(spark, [(None, "All rights reserved")] * 2)
    )
    assert (
        collect_sorted_rows(scan_licenses(docs), "doc_id", "licenses")
        == [(None, [RESERVED])] * 2
    )
    assert_extra_columns_preserved(scan_licenses(docs), "licenses", "sentence_ids")
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_stated_licenses_query_on_corpus(spark, corpus_dir):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0-only",
        "MIT License": "MIT",
        "All rights reserved": RESERVED,
    }
    texts = collect_sorted_rows(read_documents(spark, corpus_dir), "doc_id", "text")
    actual = {
        row.doc_id: set(row.licenses)
        for row in stated_licenses(spark, corpus_dir).collect()
    }
    assert actual == {
        i: {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in text
        }
        for i, text in texts
    }
