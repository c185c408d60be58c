"""Find licences in texts by their sentences.

A text is cut into sentences, each is normalised (lower case, everything but
letters and digits one blank) and looked up among the sentences that known
licences consist of.  What remains of a text is a short sequence of sentence
identifiers; a licence is found where its rule, an ordered list of
identifiers, occurs in that sequence without another known sentence between.

A text is read three times: with line breaks as blanks, for licences whose
lines are wrapped; with empty lines as ends of sentences too, for wrapped
licences under a title or copyright line without a full stop; and with all line
breaks as ends of sentences, for notices right under such lines.  Texts without
any of the words that every rule has at least one of are not cut at all.

Everything is a column expression: no shuffle, no Python.  Null and empty
texts have no licence.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licences and notices, by identifier.
SENTENCES = {
    "rights-reserved": "All rights reserved.",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-title": "The MIT License (MIT)",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:"
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "as-is": (
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl-grant": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "gpl-warranty": (
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "mpl-notice": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v."
    ),
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
}

#: Licence and the sentences that make it, in their order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-grant", "apache-condition"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-grant", "gpl-warranty"]),
    ("BSD", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("all-rights-reserved", ["rights-reserved"]),
]

#: Every rule has a sentence with one of these, in small or capital letters.
MARKERS = ["licen", "permi", "warrant", "rights reserved", "redistribut"]

_SENTENCE_END = r"(?<=[.:;!?])\s+"
#: A line without letters and digits is empty, so that one in a comment may have the comment's marks.
_EMPTY_LINE = r"\n[^\p{L}\p{N}\n]*\n"


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentence_ids(text: Column, ends: str) -> Column:
    """The identifiers of the known sentences of ``text``, in their order."""
    known = F.create_map(*[F.lit(x) for name, said in SENTENCES.items() for x in (normalised(said), name)])
    found = F.transform(
        F.split(text, ends), lambda s: F.try_element_at(known, F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    )
    return F.filter(found, lambda name: name.isNotNull())


def licences_of(ids: Column) -> Column:
    """The licences whose rules ``ids`` holds, each once, in the order of the rules."""
    sequence = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    hits = [F.when(sequence.contains(f" {' '.join(rule)} "), F.lit(name)) for name, rule in RULES]
    return F.array_distinct(F.array_compact(F.array(*hits)))


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licences``, the names found, and ``licence_sentences``, the identifiers behind them.

    Columns of ``docs`` with these names are replaced.
    """
    text = F.col(f"`{text_col}`")
    marked = text.rlike("(?i)" + "|".join(MARKERS))
    ends = [_SENTENCE_END, f"{_SENTENCE_END}|{_EMPTY_LINE}", rf"{_SENTENCE_END}|\n"]
    readings = [sentence_ids(text, end) for end in ends]
    none = F.array().cast("array<string>")
    names = reduce(F.array_union, map(licences_of, readings))
    return docs.withColumns(
        {
            "licences": F.when(marked, names).otherwise(none),
            "licence_sentences": F.when(marked, reduce(F.array_union, readings)).otherwise(none),
        }
    )
