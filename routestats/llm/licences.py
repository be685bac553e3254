"""Licence scan: texts that are a known licence, whatever their layout.

Every text is brought to a canonical form: folded case, no copyright lines,
punctuation and white space reduced to single spaces, and one spelling for
words and phrases that licence texts spell in several ways. Texts whose
canonical forms are equal have equal digests, so whole texts are looked up by
an equi-join. A document is looked up as a whole and by each of its lines, where
short licence notices stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word or phrase, and the one kept; both in canonical form.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "per cent": "percent", "copyright owner": "copyright holder", "copyright owners": "copyright holders",
    "favour": "favor", "honour": "honor", "merchantibility": "merchantability", "organisation": "organization", "centre": "center",
    "acknowledgement": "acknowledgment", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "fulfilment": "fulfillment", "http": "https", "whilst": "while", "wilful": "willful",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
License."""


def _full_texts() -> Iterator[tuple[str, str]]:
    """(SPDX identifier, text) of the licences in ``licence_texts``, in the forms in which they are handed on."""
    for file in files("routestats.llm").joinpath("licence_texts").iterdir():
        spdx, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        yield spdx, text
        # The terms without the advice on how to apply them.
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        yield from ((spdx, terms), (spdx, terms + end))
        # The terms without the title, or the remarks of the publisher, that a ruler sets apart.
        yield spdx, max(re.split(r"\n=+\n", text), key=len)
        if spdx.startswith("BSD"):
            for form in (text, re.sub(r"(?m)^\s*\d\. ", "", text), re.sub(r"(?m)^\s*\* ", "1. ", text, count=1).replace("* ", "2. ")):
                yield from ((spdx, form), (spdx, f"BSD {spdx[4]}-Clause License\n{form}"), (spdx, f"The BSD {spdx[4]}-Clause License\n{form}"))


#: Licence texts and the notices that stand for them, by SPDX identifier.
KNOWN_LICENCES = [
    *_full_texts(),
    ("MIT", _MIT), ("MIT", "MIT License " + _MIT), ("MIT", "The MIT License (MIT) " + _MIT), ("ISC", _ISC), ("ISC", "ISC License " + _ISC),
    ("Apache-2.0", _APACHE_NOTICE),
    *[(spdx, form.format(name)) for spdx, name in [
        ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"),
        ("GPL-2.0-only", "GNU General Public License, version 2"), ("GPL-3.0-only", "GNU General Public License, version 3"),
        ("LGPL-3.0-only", "GNU Lesser General Public License, version 3"), ("AGPL-3.0-only", "GNU Affero General Public License, version 3"),
        ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("MPL-2.0", "Mozilla Public License, version 2.0"),
        ("CC0-1.0", "CC0 1.0"), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
        ("CC-BY-ND-4.0", "CC BY-ND 4.0"), ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0"), ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0"),
    ] for form in ("{}", "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
                   "This work is licensed under {}", "This work is licensed under the {}", "Distributed under the {}")],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in (
        "MIT", "ISC", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-3.0-only", "AGPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause",
        "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")],
]


#: What begins a holder's name after "copyright" or "(c)": a capital, but not of a word with which licence texts go on there.
_HOLDER = (r"(?!(?i:act|and|disclaimers?|holders?|interests?|laws?|licen[cs]es?|notices?|or|owners?|ownership|permissions?|"
           r"statements?|treaty|you)\b)[\p{Lu}\p{Lo}]")
#: A line that states a copyright. Wrapped licence texts have other lines that begin with the same word, or with an item (c).
_COPYRIGHT_LINE = (r"^[\s/*#;-]*+(?:©|(?i:copyright\s*+(?:\(c\)|©))|(?i:all rights reserved)\W*$|"
                   r"(?i:(?:\(c\)\s*+)?+copyright\b|\(c\))[\s:,]*+(?:(?i:by)\s++)?+(?:[<\[{]|\d{4}|" + _HOLDER + "))")


def plain(line: Column) -> Column:
    """A line's letters and digits, folded, with one space for all else; nothing if it is a copyright line."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(line.rlike(_COPYRIGHT_LINE), F.lit("")).otherwise(words)


def respelt(words: Column) -> Column:
    """Plain words with one spelling for each word or phrase that has several."""
    spaced = F.concat(F.lit(" "), words, F.lit(" "))
    return F.trim(reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")), EQUIVALENT_SPELLINGS.items(), spaced))


def _plain_lines(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, r"\R"), plain), lambda line: line != "")


def licence_digests(spark: SparkSession, licences: list[tuple[str, str]] | DataFrame = KNOWN_LICENCES) -> DataFrame:
    """(digest, licence, length) of known licence texts, given as (licence, text). If licences share a text, the least name is kept."""
    known = licences if isinstance(licences, DataFrame) else spark.createDataFrame(licences, "licence string, text string")
    return (known.withColumn("form", respelt(F.array_join(_plain_lines(F.col("text")), " "))).where("form <> ''")
            .groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("form")).alias("length")))


def scan_licences(docs: DataFrame, digests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, licence, whole_text, n_lines) for each document and licence found in it.

    ``whole_text`` tells that the entire text is the licence, ``n_lines`` how many
    of its lines are one on their own. Documents without a known licence, NULL
    texts and texts without a letter or digit give no row. Rows with the same id
    are counted together.
    """
    # No spelling is twice as long as another, so a text beyond twice the longest licence cannot be one.
    longest = 2 * (digests.agg(F.max("length")).head()[0] or 0)
    lines = docs.select(F.col(id_col), _plain_lines(F.col(text_col).cast("string")).alias("lines"))
    parts = lines.select(id_col, F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("words"))),
        F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("words"))))).alias("part"))
    forms = parts.where(F.length("part.words").between(1, longest)).select(
        id_col, "part.whole", F.sha2(respelt(F.col("part.words")), 256).alias("digest"))
    return (forms.join(digests.select("digest", "licence"), "digest").groupBy(id_col, "licence")
            .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines")))
