"""Licences recognised by the usual wordings of their notices."""

import pytest

from shoplens.llm.licenses import scan_licenses

# Notices made up for the test in the wordings that projects use.
NOTICES = {
    "This software is licensed under the terms of the MIT license.": ["MIT"],
    "MIT License\n\nCopyright (c) 2020 Someone": ["MIT"],
    "The MIT License (MIT)": ["MIT"],
    "Released under the Apache License 2.0": ["Apache-2.0"],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
    "This program and the accompanying materials are made\n"
    "available under the terms of the Eclipse Public License 2.0\n"
    "which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
    "Distributed under the Boost Software License, Version 1.0.\n(See the file)": ["BSL-1.0"],
    "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, "
    "and to alter it and redistribute it\nfreely, subject to the following restrictions:\n1. none": ["Zlib"],
    "This project is\nreleased under the terms\nof the GNU General Public License, version 3.": ["GPL-3.0"],
    "It is not known whether it was released under the MIT license or not.": [],
    "We compared the MIT License with others.": [],
    "": [],
}


def test_usual_notices(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(docs.union(docs.limit(0))).collect()}
    assert got == dict(enumerate(NOTICES.values()))
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sentence", ["released under house rules", "this file is available under the terms of house rules"])
def test_own_sentences_may_use_any_wording(spark, sentence):
    docs = spark.createDataFrame([(1, "Words. Distributed under house rules.")], "doc_id long, text string")
    got = scan_licenses(docs, {sentence: "house"}, [("House", ["house"])]).first()
    assert (got.sentences, got.license) == (["house"], "House")
