"""Licence recognition by known sentences and rules over their order.

Texts are normalised to lower-case words, with marks where a line or a sentence
ends.  A known sentence is found wherever its words follow each other from one
mark to another, on one line or wrapped over several, and is mapped to its
identifier.  The identifiers found in a document, in reading order, are matched
against rules: a licence is recognised where its rule's sentences follow each
other.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPRIETARY = "proprietary"

_GNU = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation either version {} of the license or at your option any later version"
_GNU_ONLY = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation version {} of the license"
# Names by which notices and headings refer to a licence, normalised, with its identifier.
NAMES = {
    "mit license": "mit",
    "mit license mit": "mit",
    "apache license version 2 0": "apache-2",
    "apache license 2 0": "apache-2",
    "apache 2 0 license": "apache-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v3 0": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license v2 0": "gpl-2",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu affero general public license version 3": "agpl-3",
    "bsd 3 clause license": "bsd-3",
    "bsd 2 clause license": "bsd-2",
    "isc license": "isc-grant",
    "mozilla public license version 2 0": "mpl-2",
    "mozilla public license 2 0": "mpl-2",
    "eclipse public license version 2 0": "epl-2",
    "eclipse public license v 2 0": "epl-2",
    "eclipse public license 2 0": "epl-2",
    "boost software license version 1 0": "boost",
    "zlib license": "zlib",
}
# Known sentences of licence texts and notices, normalised, with their identifiers; * stands for one to twelve words.
SENTENCES = {
    "all rights reserved": "reserved",
    "licensed under the apache license version 2 0 the license": "apache-2",
    "apache license version 2 0 january 2004": "apache-2",
    "you may not use this file except in compliance with the license": "apache-comply",
    "spdx license identifier apache 2 0": "apache-2",
    "spdx license identifier mit": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the software is provided as is without warranty of any kind": "as-is",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "the above copyright notice and this permission notice shall be included in all copies": "mit-notice",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "spdx license identifier isc": "isc-grant",
    "gnu general public license version 3 29 june 2007": "gpl-3",
    "gnu general public license version 2 june 1991": "gpl-2",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1",
    "gnu affero general public license version 3 19 november 2007": "agpl-3",
    _GNU.format("general public license", "3"): "gpl-3",
    _GNU.format("general public license", "2"): "gpl-2",
    _GNU.format("lesser general public license", "3"): "lgpl-3",
    _GNU.format("lesser general public license", "2 1"): "lgpl-2.1",
    _GNU.format("affero general public license", "3"): "agpl-3",
    _GNU_ONLY.format("general public license", "3"): "gpl-3",
    _GNU_ONLY.format("general public license", "2"): "gpl-2",
    "this program is free software": "free-software",
    "spdx license identifier gpl 3 0 or later": "gpl-3",
    "spdx license identifier gpl 3 0 only": "gpl-3",
    "spdx license identifier gpl 2 0 or later": "gpl-2",
    "spdx license identifier gpl 2 0 only": "gpl-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "spdx license identifier bsd 3 clause": "bsd-3",
    "spdx license identifier bsd 2 clause": "bsd-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "neither the name of * nor the names of * contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "this software is provided by * as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed": "bsd-disclaimer",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "spdx license identifier apache 2 0 or mit": "apache-or-mit",
    "spdx license identifier mit or apache 2 0": "apache-or-mit",
    "spdx license identifier mpl 2 0": "mpl-2",
    "spdx license identifier epl 2 0": "epl-2",
    "spdx license identifier bsl 1 0": "boost",
    "spdx license identifier zlib": "zlib",
    "spdx license identifier cc0 1 0": "cc0",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0": "epl-2",
    "boost software license version 1 0 august 17th 2003": "boost",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib",
    "cc0 1 0 universal": "cc0",
    "licensed under cc0 1 0": "cc0",
    "to the extent possible under law * has waived all copyright and related or neighboring rights to this work": "cc0",
}
SENTENCES |= {form.format(name): found for name, found in NAMES.items() for form in ("{}", "the {}", "licensed under the {}")}

# Licences by the sentences that follow each other in their notices; the first rule that matches is the main one.
RULES = [
    ("Apache-2.0", ["apache-2", "apache-comply"]),
    ("Apache-2.0", ["apache-2"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice", "as-is"]),
    ("MIT", ["mit"]),
    ("Apache-2.0", ["apache-or-mit"]),
    ("MIT", ["apache-or-mit"]),
    ("AGPL-3.0", ["agpl-3"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-3"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-disclaimer"]),
    ("BSD-2-Clause", ["bsd-2"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-2.0", ["epl-2"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by"]),
    (PROPRIETARY, ["reserved"]),
]

# The many ways in which a notice begins; all of them are read as "licensed under".
_NOTICE = (
    "\\b(?:(?:this|the) \\n?(?:project|software|work|code|file|program|library|package|repository) \\n?is \\n?)?"
    "(?:licensed|released|distributed|available|published) \\n?under \\n?(?:the \\n?terms \\n?of \\n?)?"
).replace(" \\n?", "[ \\n]+")


def _pattern(sentence: str) -> str:
    """A regular expression for a sentence that may be wrapped; * stands for one to twelve words."""
    return "[ \\n]+".join(sentence.split()).replace("*[ \\n]+", "(?:[^ \\n]++[ \\n]++){1,12}?")


def _identified(text: Column, sentences: dict[str, str]) -> Column:
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), "[.!?:;]\\s", "\n")
    words = F.regexp_replace(F.regexp_replace(marked, "[^\\p{L}\\p{N}\\n]+", " "), _NOTICE, "licensed under ")
    sentences = {re.sub(_NOTICE, "licensed under ", sentence): name for sentence, name in sentences.items()}
    # The longest sentence that fits is taken.
    patterns = "|".join(_pattern(s) for s in sorted(sentences, key=len, reverse=True))
    found = F.regexp_extract_all(words, F.lit(f"\n ?({patterns})(?= ?\n)"), F.lit(1))
    known = F.create_map(*[F.lit(x) for pair in sentences.items() for x in pair])
    open_ones = [(f"^{_pattern(s)}$", name) for s, name in sentences.items() if "*" in s]

    def identifier(sentence: Column) -> Column:
        return F.coalesce(
            known[F.regexp_replace(sentence, "[ \\n]+", " ")],
            *[F.when(sentence.rlike(pattern), F.lit(name)) for pattern, name in open_ones],
        )

    return F.transform(found, identifier)


def scan_licenses(
    docs: DataFrame,
    sentences: dict[str, str] = SENTENCES,
    rules: list[tuple[str, list[str]]] = RULES,
) -> DataFrame:
    """Licences named in each row of `docs` (doc_id, text; more columns are ignored).

    Returns doc_id, sentences (identifiers in reading order), licenses (those
    whose rules match, in the rules' order, each once) and license (the first,
    or null).  PROPRIETARY is reported only where no other licence is found,
    as most licence texts reserve all other rights.  A null or empty text has none.
    Repeated rows each give a row, and an empty table gives none.
    """
    none = F.expr("cast(array() as array<string>)")
    found = docs.select("doc_id", F.coalesce(_identified(F.col("text"), sentences), none).alias("sentences"))
    order = F.concat(F.lit("|"), F.array_join("sentences", "|"), F.lit("|"))
    matches = F.array(
        *[F.when(order.contains("|" + "|".join(rule) + "|"), F.lit(name)) for name, rule in rules]
    )
    licenses = F.array_distinct(F.array_compact(matches))
    others = F.array_remove(licenses, PROPRIETARY)
    licenses = F.when(F.size(others) > 0, others).otherwise(licenses)
    return found.withColumn("licenses", licenses).withColumn("license", F.get("licenses", F.lit(0)))
