"""Recognise software and content licences by their sentences.

Known licence sentences are searched in every document by their words alone:
case and whatever stands between words (spaces, line breaks, comment marks) do
not matter, so wrapped licence texts and file headers are recognised.  The identifiers found, in text order, are then matched
against licence rules: a rule holds if its identifiers occur in its order,
with anything between them.  Everything is built from Spark SQL functions; a
document is read once and nothing is shuffled.

A sentence starts and ends at a line break, at a full stop followed by white
space, or at an end of the text; it may run over any number of lines.

Defined cases: null and empty texts have no licence; a sentence that occurs
repeatedly counts at each place; a document may match several rules and then
lists all of them, most specific names as stated in ``RULES``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier of each known sentence, with the wordings that stand for it.
SENTENCES: dict[str, list[str]] = {
    "apache2-short": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\").",
        "This project is licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "apache2-grant": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ],
    "apache2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit-short": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "gpl2-short": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "gpl3-short": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "gpl-grant-2": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "gpl-grant-3": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "gpl-copy": [
        "You should have received a copy of the GNU General Public License along with this program.",
        "You should have received a copy of the GNU General Public License along with this program; if not, write to the "
        "Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
        "You should have received a copy of the GNU General Public License along with this program; if not, write to the "
        "Free Software Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA 02111-1307 USA.",
    ],
    "mpl2": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

#: Each licence with the sentence sequences, in order, that establish it.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["apache2-short"]),
    ("Apache-2.0", ["apache2-grant", "apache2-copy"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-2.0-only", ["gpl2-short"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("GPL-2.0-or-later", ["gpl-grant-2", "gpl-copy"]),
    ("GPL-3.0-or-later", ["gpl-grant-3", "gpl-copy"]),
    ("MPL-2.0", ["mpl2"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
]

#: Rules that another rule, when it also holds, makes redundant.
IMPLIED_BY = {"BSD-2-Clause": "BSD-3-Clause"}

#: What stands between words, and those of such gaps at which a sentence may start or end.
GAP = "[^A-Za-z0-9]"
SENTENCE_END = rf"{GAP}*?(?:[\r\n]|\.[ \t]|\z)"


def normalise(sentence: Column) -> Column:
    """Lower-case the letters and digits of a sentence, single-spaced."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _normalised(text: str) -> str:
    return " ".join("".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split())


def _known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier."""
    return {_normalised(w): name for name, wordings in SENTENCES.items() for w in wordings}


def _sentence_pattern(known: list[str]) -> str:
    """Finds known sentences, however their words are wrapped, indented or marked as comments.

    Shorter sentences come first: a line that is a sentence by itself counts as that one.
    """
    wordings = "|".join(s.replace(" ", f"{GAP}++") for s in sorted(known, key=lambda s: (len(s), s)))
    return rf"(?i)(?:^|(?<=[A-Za-z0-9])(?={SENTENCE_END})){GAP}*+({wordings})(?![A-Za-z0-9])(?={SENTENCE_END})"


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``sentence_ids`` in text order and the sorted ``licences`` they establish."""
    known = _known_sentences()
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    sentences = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(_sentence_pattern(list(known))), F.lit(1))
    ids = F.transform(sentences, lambda s: F.try_element_at(table, normalise(s)))
    found = docs.select(F.col(id_col), ids.alias("sentence_ids"))
    trail = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))
    names = F.array_compact(F.array(*[
        F.when(trail.rlike(".*".join(f" {step} " for step in steps)), F.lit(name)) for name, steps in RULES
    ]))
    for general, special in IMPLIED_BY.items():
        names = F.when(F.array_contains(names, special), F.array_remove(names, general)).otherwise(names)
    return found.withColumn("licences", F.when(F.size("sentence_ids") > 0, F.array_sort(F.array_distinct(names)))
                            .otherwise(F.array().cast("array<string>")))
