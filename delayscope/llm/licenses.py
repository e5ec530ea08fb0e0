"""Licence notices in documents: ordered signature rules over normalised words.

A rule is a regular expression over lower-case words, with a label and a
priority. A document is searched only if it holds one of the gate keywords, and
a rule is tried only where its first word stands. Of overlapping detections,
one that lies inside another of the same or higher priority is dropped. All of
it is SQL functions on the row; nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: all ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases of which every place counts, whatever else is detected there.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: A document without any of these holds no notice: every match of every rule contains one.
GATES = ("licen", "copyright", "rights reserved", "public domain", " cc ", "cc0", "creative commons", "confidential", "reproduced",
         "gpl", "fdl", "apache", "mpl", "epl", "cddl", " cpl", "upl", "artistic", "bsl", "busl", " afl", " osl", " ms pl", " ms rl", "bsd",
         "zlib", "wtfpl", " psf", " ofl", "lppl", "ncsa", "odbl", "odc by", "pddl", "expat", "x11", " isc ", "mit 0", "mit no attribution",
         "the mit ", "under mit ", "by mit ", "with mit ")

_V = r"(?: ?v| version)? ?"
#: Names of licences as they are written, most specific first within a family.
NAMES = {
    "agpl-3.0": rf"(?:gnu )?(?:affero general public licen[sc]e|agpl){_V}3(?: 0)?",
    "agpl-1.0": rf"affero general public licen[sc]e{_V}1(?: 0)?",
    "lgpl-3.0": rf"(?:gnu )?(?:lesser general public licen[sc]e|lgpl){_V}3(?: 0)?",
    "lgpl-2.1": rf"(?:gnu )?(?:lesser general public licen[sc]e|lgpl){_V}2 1",
    "lgpl-2.0": rf"(?:gnu )?(?:library general public licen[sc]e|lgpl){_V}2(?: 0)?",
    "gpl-3.0": rf"(?:gnu )?(?:general public licen[sc]e|gpl){_V}3(?: 0)?",
    "gpl-2.0": rf"(?:gnu )?(?:general public licen[sc]e|gpl){_V}2(?: 0)?",
    "gpl-1.0": rf"(?:gnu )?(?:general public licen[sc]e|gpl){_V}1(?: 0)?",
    "gfdl-1.3": rf"(?:gnu )?(?:free documentation licen[sc]e|gfdl|fdl){_V}1 3",
    "gfdl-1.2": rf"(?:gnu )?(?:free documentation licen[sc]e|gfdl|fdl){_V}1 2",
    "gfdl-1.1": rf"(?:gnu )?(?:free documentation licen[sc]e|gfdl|fdl){_V}1 1",
    "apache-2.0": rf"apache(?: software)?(?: licen[sc]e)?{_V}2(?: 0)?",
    "apache-1.1": rf"apache(?: software)?(?: licen[sc]e)?{_V}1 1",
    "apache-1.0": rf"apache(?: software)?(?: licen[sc]e)?{_V}1 0",
    "mit-0": r"mit (?:no attribution|0)(?: licen[sc]e)?",
    "mit": r"(?:mit|expat|x11)(?: licen[sc]e)?",
    "bsd-4-clause": r"(?:original|4 clause|four clause) bsd(?: licen[sc]e)?|bsd 4 clause(?: licen[sc]e)?",
    "bsd-3-clause": r"(?:new|modified|revised|3 clause|three clause) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?",
    "bsd-2-clause": r"(?:simplified|freebsd|2 clause|two clause) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?",
    "0bsd": r"(?:zero clause bsd|0bsd|bsd zero clause)(?: licen[sc]e)?",
    "isc": r"isc(?: licen[sc]e)?",
    "mpl-2.0": rf"(?:mozilla public licen[sc]e|mpl){_V}2(?: 0)?",
    "mpl-1.1": rf"(?:mozilla public licen[sc]e|mpl){_V}1 1",
    "mpl-1.0": rf"(?:mozilla public licen[sc]e|mpl){_V}1 0",
    "epl-2.0": rf"(?:eclipse public licen[sc]e|epl){_V}2(?: 0)?",
    "epl-1.0": rf"(?:eclipse public licen[sc]e|epl){_V}1(?: 0)?",
    "cddl-1.1": rf"(?:common development and distribution licen[sc]e|cddl){_V}1 1",
    "cddl-1.0": rf"(?:common development and distribution licen[sc]e|cddl){_V}1(?: 0)?",
    "cpl-1.0": rf"(?:common public licen[sc]e|cpl){_V}1(?: 0)?",
    "eupl-1.2": rf"(?:european union public licen[sc]e|eupl){_V}1 2",
    "eupl-1.1": rf"(?:european union public licen[sc]e|eupl){_V}1 1",
    "artistic-2.0": rf"(?:perl )?artistic(?: licen[sc]e)?{_V}2(?: 0)?",
    "artistic-1.0": rf"(?:perl )?artistic(?: licen[sc]e)?{_V}1(?: 0)?",
    "bsl-1.0": rf"(?:boost software licen[sc]e|bsl){_V}1(?: 0)?",
    "busl-1.1": rf"(?:business source licen[sc]e|busl){_V}1 1",
    "afl-3.0": rf"(?:academic free licen[sc]e|afl){_V}3(?: 0)?",
    "osl-3.0": rf"(?:open software licen[sc]e|osl){_V}3(?: 0)?",
    "ms-pl": r"(?:microsoft public licen[sc]e|ms pl)",
    "ms-rl": r"(?:microsoft reciprocal licen[sc]e|ms rl)",
    "zlib": r"zlib(?: libpng)?(?: licen[sc]e)?",
    "unlicense": r"unlicen[sc]e",
    "wtfpl": r"wtfpl|do what the fuck you want to public licen[sc]e",
    "psf-2.0": rf"(?:python software foundation licen[sc]e|psf){_V}2(?: 0)?",
    "postgresql": r"postgresql licen[sc]e",
    "openssl": r"openssl(?: ssleay)? licen[sc]e",
    "ofl-1.1": rf"(?:sil )?(?:open font licen[sc]e|ofl){_V}1 1",
    "lppl-1.3c": rf"(?:latex project public licen[sc]e|lppl){_V}1 3c?",
    "ncsa": r"(?:university of illinois )?ncsa(?: open source)?(?: licen[sc]e)?",
    "upl-1.0": rf"(?:universal permissive licen[sc]e|upl){_V}1(?: 0)?",
    "vim": r"vim licen[sc]e",
    "odbl-1.0": rf"(?:open database licen[sc]e|odbl){_V}(?:1(?: 0)?)?",
    "odc-by-1.0": rf"(?:open data commons attribution licen[sc]e|odc by){_V}(?:1(?: 0)?)?",
    "pddl-1.0": rf"(?:public domain dedication and licen[sc]e|pddl){_V}(?:1(?: 0)?)?",
    "cc0-1.0": r"(?:cc0|cc zero|creative commons zero)(?: universal)?(?: 1 0)?(?: universal)?",
}
#: Creative Commons licences are a rule: the clauses that follow "by", and the version.
_CLAUSES = {
    "by-nc-nd": r"(?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv\w*)",
    "by-nc-sa": r"(?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)",
    "by-nc": r"(?:by|attribution) (?:nc|non ?commercial)",
    "by-nd": r"(?:by|attribution) (?:nd|no ?deriv\w*)",
    "by-sa": r"(?:by|attribution) (?:sa|share ?alike)",
    "by": r"(?:by|attribution)",
}
NAMES |= {f"cc-{clause}-{version}": rf"(?:cc|creative commons) {words}(?: licen[sc]e)?{_V}{version.replace('.', ' ')}"
          for version in ("4.0", "3.0", "2.5", "2.0", "1.0") for clause, words in _CLAUSES.items()}

#: Ways to invoke a named licence: (priority, first words, pattern before the name).
FORMS = (
    (3, ("spdx",), r"spdx licen[sc]e identifier "),
    (2, ("licensed", "released", "distributed", "published", "available", "provided", "covered"),
     r"\w+ (?:\w+ )?(?:under|by|with) (?:the (?:terms of the )?)?"),
    (1, (), ""),
)
#: Notices that name no licence of the list.
GENERAL = (
    ("public-domain", 1, ("released", "dedicated", "placed"), r"\w+ (?:in|to|into) the public domain"),
    ("public-domain", 0, ("public",), r"public domain"),
    ("copyright", 0, ("copyright",), r"copyright (?:c )?(?:19|20)\d\d"),
    ("proprietary", 1, ("proprietary",), r"proprietary and confidential"),
    ("permission-required", 1, ("no",), r"no part of this (?:\w+ ){1,3}may be reproduced"),
    ("open-source", 0, ("open",), r"open source licen[sc]e"),
)
#: Words that a notice spans at most.
SPAN = 20
CONFIDENCE = (0.5, 0.8, 0.95, 1.0)


class Rule(NamedTuple):
    label: str
    priority: int
    first: tuple[str, ...]
    pattern: str


def _first_words(pattern: str) -> tuple[str, ...]:
    """The words of a pattern that a match can begin with."""
    words = set(regex.findall(r"[a-z0-9]+", pattern.replace("[sc]", "s"))) | {"unlicence", "licence"}
    # A version may be part of the word, as in gplv3.
    words |= {f"{word}{v}{digit}" for word in words for v in ("", "v") for digit in "1234"}
    name = regex.compile(pattern)
    return tuple(sorted(w for w in words if name.fullmatch(w) or name.fullmatch(w + " ", partial=True)))


def rules() -> list[Rule]:
    """All signature rules, in order of precedence."""
    out = []
    for priority, first, before in FORMS:
        for label, name in NAMES.items():
            if not before and not regex.search(r"\d", label):
                # On its own, a name without a version may be any word, as "mit" is in German.
                name = name.replace("(?: licen[sc]e)?", " licen[sc]e")
            out.append(Rule(label, priority, first or _first_words(name), f"{before}(?:{name})"))
    return out + [Rule(*general) for general in GENERAL]


def _literal_map(found: list[Rule]) -> Column:
    by_word: dict[str, list[str]] = {}
    for order, rule in enumerate(found):
        for word in rule.first:
            by_word.setdefault(word, []).append(
                f"named_struct('priority', {rule.priority}, 'order', {-order}, 'label', '{rule.label}', "
                f"'pattern', r'^(?:{rule.pattern})(?= |$)')")
    return F.expr("map(" + ", ".join(f"'{w}', array({', '.join(r)})" for w, r in sorted(by_word.items())) + ")")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its licence notices.

    Columns: id, n_words, n_base, first_word, last_word, base_labels, labels,
    score, detections. The base columns describe the places of PHRASES, which
    always count; `labels` adds the labels of the remaining detections, listed
    in `detections` with their first word and length in words. `score` is the
    confidence of the strongest notice, 0 without one. A null text counts as
    empty: no words, null positions, empty labels. Repeated rows each get their own result.
    """
    upper, low = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(
        F.translate(F.coalesce(F.col(text_col), F.lit("")), upper, low), BETWEEN, " ")), F.lit(" "))
    gate = F.lit(False)
    for keyword in GATES:
        gate = gate | F.col("plain").contains(keyword)
    rows = docs.select(F.col(id_col).alias("id"), plain.alias("plain"))
    rows = rows.select(
        "id", F.when(F.col("plain") == "  ", 0).otherwise(
            F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) - 1).cast("bigint").alias("n_words"),
        F.when(gate, F.split(F.trim("plain"), " ")).alias("words"))

    def at(k: int, i: Column) -> Column:
        return F.get(F.col("words"), i + k)

    def place(w: Column, i: Column) -> Column:
        label = F.lit(None).cast("string")
        for name, phrase in PHRASES.items():
            parts = phrase.split(" ")
            match = w == parts[0]
            for k, part in enumerate(parts[1:], 1):
                match = match & (at(k, i) == part)
            label = F.when(match, F.lit(name)).otherwise(label)
        return F.struct(i.alias("start"), label.alias("label"))

    known = _literal_map(rules())
    first_words = F.array(*[F.lit(w) for w in sorted({w for r in rules() for w in r.first})])

    def best(hit: Column) -> Column:
        """The strongest rule that matches from this word on."""
        window = F.array_join(F.slice(F.col("words"), hit["start"] + 1, SPAN), " ")
        matches = F.transform(F.element_at(known, hit["word"]), lambda r: F.struct(
            r["priority"].alias("priority"), F.regexp_extract_all(window, r["pattern"], F.lit(0)).alias("found"),
            r["order"].alias("order"), r["label"].alias("label")))
        matches = F.transform(F.filter(matches, lambda m: F.size(m["found"]) > 0), lambda m: F.struct(
            m["priority"].alias("priority"), F.size(F.split(m["found"][0], " ")).alias("length"),
            m["order"].alias("order"), m["label"].alias("label"), hit["start"].alias("start")))
        return F.array_max(matches)

    hits = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("start"), w.alias("word"))),
                    lambda h: F.array_contains(first_words, h["word"]))
    rows = rows.select(
        "id", "n_words", F.filter(F.transform("words", place), lambda p: p["label"].isNotNull()).alias("places"),
        F.filter(F.transform(hits, best), lambda d: d.isNotNull()).alias("found"))

    def stands(d: Column, k: Column) -> Column:
        # One detection starts at a word at most, so the SPAN before hold all that can contain it.
        before = F.slice(F.col("found"), F.greatest(k - SPAN + 1, F.lit(1)), F.least(k, F.lit(SPAN)))
        return ~F.exists(before, lambda o: (o["start"] < d["start"]) & (o["priority"] >= d["priority"])
                         & (o["start"] + o["length"] >= d["start"] + d["length"]))

    rows = rows.withColumn("found", F.filter("found", stands))
    none = F.array().cast("array<string>")
    base = F.coalesce(F.array_sort(F.array_distinct(F.col("places.label"))), none)
    labels = F.array_sort(F.array_union(base, F.coalesce(F.col("found.label"), none)))
    confidence = F.array(*[F.lit(c) for c in CONFIDENCE])
    strongest = F.array_max(F.transform("found", lambda d: F.element_at(confidence, d["priority"] + 1)))
    return rows.select(
        F.col("id").alias(id_col), "n_words", F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_base"),
        F.array_min("places.start").cast("bigint").alias("first_word"),
        F.array_max("places.start").cast("bigint").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.greatest(F.coalesce(strongest, F.lit(0.0)), F.when(F.size("places") > 0, CONFIDENCE[0]).otherwise(0.0)).alias("score"),
        F.transform("found", lambda d: F.struct(d["label"].alias("label"), d["start"].alias("start"), d["length"].alias("length"))
                    ).alias("detections"))
