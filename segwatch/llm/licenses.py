"""License notices in texts, by ordered signature rules.

Every rule is a pattern over the words of a text, with a keyword that a text
must hold before the pattern is tried. Where findings overlap, the more
specific kind of rule wins and hides what lies inside it, so that "GNU Lesser General Public License,
version 3" isn't also taken for the GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm.shared import documents

#: Phrases that always count, whatever the rules make of them, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licenses: label, name as it is written, keywords of which a
# text must hold one, versions ("" stands for no version). Names and versions are patterns over
# lower-case words; punctuation in a text separates words like a blank.
LICENSES = [
    ("apache", "apache(?: software)?", "apache", ["2 0", "1 1", "1 0", ""]),
    ("mit", "(?:mit|expat)", "mit", [""]),
    ("x11", "x11", "x11", [""]),
    ("isc", "isc", "isc", [""]),
    ("bsd-2-clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd", [""]),
    ("bsd-3-clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", "bsd", [""]),
    ("bsd-4-clause", "(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd", [""]),
    ("bsd-0-clause", "(?:0bsd|bsd zero clause|zero clause bsd)", "bsd", [""]),
    ("bsd", "(?:bsd|berkeley software distribution)", "bsd|berkeley", [""]),
    ("gpl", "(?:gnu )?(?:gpl|general public)", "gpl|general public", ["3 0", "3", "2 0", "2", "1", ""]),
    ("lgpl", "(?:gnu )?(?:lgpl|(?:lesser|library) general public)", "lgpl|lesser|library general", ["3 0", "3", "2 1", "2 0", "2", ""]),
    ("agpl", "(?:gnu )?(?:agpl|affero general public)", "agpl|affero", ["3 0", "3", "1 0", ""]),
    ("gfdl", "(?:gnu )?(?:gfdl|free documentation)", "gfdl|free documentation", ["1 3", "1 2", "1 1", ""]),
    ("mpl", "(?:mpl|mozilla public)", "mpl|mozilla", ["2 0", "1 1", "1 0", ""]),
    ("epl", "(?:epl|eclipse public)", "epl|eclipse", ["2 0", "1 0", ""]),
    ("edl", "eclipse distribution", "eclipse", ["1 0", ""]),
    ("cddl", "(?:cddl|common development and distribution)", "cddl|common development", ["1 1", "1 0", ""]),
    ("cpl", "common public", "common public", ["1 0", ""]),
    ("eupl", "(?:eupl|european union public)", "eupl|european union", ["1 2", "1 1", "1 0", ""]),
    ("artistic", "(?:perl )?artistic", "artistic", ["2 0", "1 0", ""]),
    ("bsl", "boost software", "boost", ["1 0", ""]),
    ("busl", "business source", "business source", ["1 1", ""]),
    ("sspl", "(?:sspl|server side public)", "sspl|server side", ["1", ""]),
    ("elastic", "elastic", "elastic", ["2 0", ""]),
    ("osl", "open software", "open software", ["3 0", "2 1", "2 0", "1 1", "1 0", ""]),
    ("afl", "academic free", "academic free", ["3 0", "2 1", "2 0", "1 2", "1 1", ""]),
    ("ofl", "(?:sil )?open font", "open font", ["1 1", "1 0", ""]),
    ("zlib", "zlib(?: libpng)?", "zlib", [""]),
    ("libpng", "libpng", "libpng", ["2 0", ""]),
    ("openssl", "openssl", "openssl", [""]),
    ("psf", "(?:psf|python software foundation)", "psf|python software", ["2 0", "2", ""]),
    ("php", "php", "php", ["3 01", "3 0", ""]),
    ("ruby", "ruby", "ruby", [""]),
    ("postgresql", "postgresql", "postgresql", [""]),
    ("unlicense", "(?:the )?unlicense", "unlicense", [""]),
    ("wtfpl", "(?:wtfpl|do what the f\\S* you want to public)", "wtfpl|do what the", ["2", ""]),
    ("ncsa", "(?:university of illinois )?ncsa", "ncsa", [""]),
    ("upl", "universal permissive", "universal permissive", ["1 0", ""]),
    ("ms-pl", "microsoft public", "microsoft", [""]),
    ("ms-rl", "microsoft reciprocal", "microsoft", [""]),
    ("odbl", "(?:odbl|open (?:data commons open )?database)", "odbl|database", ["1 0", ""]),
    ("odc-by", "open data commons attribution", "open data", ["1 0", ""]),
    ("pddl", "(?:pddl|public domain dedication and)", "pddl|public domain dedication", ["1 0", ""]),
    ("cecill", "cecill", "cecill", ["2 1", "2 0", "1 0", ""]),
    ("mulan", "mulan (?:psl|permissive software)", "mulan", ["v2", "2", "v1", ""]),
    ("openrail", "(?:creativeml |bigscience )?open ?rail(?: m)?", "rail", [""]),
    ("llama", "llama(?: [23](?: [123])?)?(?: community)?", "llama", [""]),
]

# Creative Commons: label, the terms as letters, the terms as words.
COMMONS = [
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative)?s?"),
    ("cc-by", "by", "attribution"),
]
COMMONS_VERSIONS = ["4 0", "3 0", "2 5", "2 0", "1 0", ""]

# Statements that need no license name: label, pattern, keyword.
STATEMENTS = [
    ("cc0", "cc0(?: 1 0)?|creative commons zero", "cc0|creative commons zero"),
    ("public-domain", "(?:dedicated to|released into|in|placed in) the public domain", "public domain"),
    ("reserved", "all rights reserved", "rights reserved"),
    ("reserved", "(?:alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)", "rechte vorbehalten|tous droits|todos los derechos"),
    ("proprietary", "(?:confidential and proprietary|proprietary and confidential)", "proprietary"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "redistribution and use"),
    ("gpl", "this program is free software you can redistribute it and or modify it", "free software"),
    ("zlib", "this software is provided as is without any express or implied warranty", "provided as is"),
]

#: Kinds of rules, the most specific first, and how sure a finding of each is.
SURE = {"tag": 1.0, "grant": 0.95, "text": 0.9, "title": 0.8, "phrase": 0.6}


class Rule(NamedTuple):
    label: str
    kind: str
    keywords: list[bytes]
    pattern: re.Pattern


class Finding(NamedTuple):
    label: str
    kind: str
    first_word: int
    last_word: int


def rules() -> list[Rule]:
    """All rules. Each license and version has one for the machine-readable
    tag, one for a grant ("licensed under ...") and one for its bare title."""
    found = []

    def add(label: str, kind: str, keywords: str, pattern: str) -> None:
        found.append(Rule(label, kind, keywords.encode().split(b"|"), re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())))

    grant = "(?:licen[sc]ed|released|distributed|available|published|provided)(?: \\S+){0,2} under(?: the)?(?: terms of)?(?: the)?"
    for label, name, keyword, versions in LICENSES:
        for version in versions:
            full = f"{label}-{version.replace(' ', '.')}" if version else label
            number = f"(?: licen[sc]e)?(?: version| v)? ?v?{version}" if version else "(?: licen[sc]e)?"
            title = f"{name}{number}" if version else f"{name} licen[sc]e"
            add(full, "grant", keyword, f"{grant} {name}{number}")
            add(full, "title", keyword, title)
            add(full, "tag", "spdx", f"spdx license identifier {label.replace('-', ' ')}{' ' + version if version else ''}(?: only| or later)?")
    for label, letters, words in COMMONS:
        for version in COMMONS_VERSIONS:
            full = f"{label}-{version.replace(' ', '.')}" if version else label
            number = f" {version}" if version else ""
            add(full, "tag", "cc", f"cc {letters}{number}")
            add(full, "grant", "creative commons", f"creative commons {words}(?: licen[sc]e)?(?: version)?{number}(?: international| unported| generic)?")
            add(full, "tag", "creativecommons", f"creativecommons org licenses {letters}{number}")
    for label, pattern, keyword in STATEMENTS:
        add(label, "text", keyword, pattern)
    return found


# Lower case for A to Z; every other byte that isn't a digit, a letter or part of a longer character becomes a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def resolved(findings: list[Finding]) -> list[Finding]:
    """Without the findings inside a longer one. Of two over the same words, or
    that overlap in part, the better kind stays; of one kind, both do if neither lies in the other."""
    order = list(SURE)
    stay: list[Finding] = []
    for f in sorted(findings, key=lambda f: (f.first_word, -f.last_word, order.index(f.kind))):
        if stay and f.first_word <= stay[-1].last_word:
            if f.last_word <= stay[-1].last_word or order.index(f.kind) > order.index(stay[-1].kind):
                continue
            if order.index(f.kind) < order.index(stay[-1].kind):
                stay.pop()
        stay.append(f)
    return stay


class Scanner:
    """Finds license notices in one text after the other."""

    def __init__(self):
        self.rules: dict[bytes, list[Rule]] = {}
        for rule in rules():
            for keyword in rule.keywords:
                self.rules.setdefault(keyword, []).append(rule)
        self.phrases = [(Rule(label, "phrase", [phrase.encode()], re.compile(rf"(?<![^ ]){phrase}(?![^ ])".encode()))) for phrase, label in PHRASES.items()]

    def __call__(self, text: str) -> tuple[int, list[Finding], list[Finding]]:
        """The number of words, all places of the phrases, and the resolved findings of all rules."""
        words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
        line = b" ".join(words)
        tried = {id(r): r for keyword, group in self.rules.items() if keyword in line for r in group}
        places = self.found(line, [r for r in self.phrases if r.keywords[0] in line])
        return len(words), places, resolved(places + self.found(line, tried.values()))

    @staticmethod
    def found(line: bytes, tried) -> list[Finding]:
        spans = sorted((m.start(), m.end(), rule.label, rule.kind) for rule in tried for m in rule.pattern.finditer(line))
        findings, at, word = [], 0, 0
        for start, end, label, kind in spans:
            word += line.count(b" ", at, start)
            at = start
            findings.append(Finding(label, kind, word, word + line.count(b" ", start, end)))
        return findings


def scanned(texts: DataFrame, key: str) -> DataFrame:
    """Per row: key, n_words, phrases (all places of the fixed phrases) and findings (what the rules make of the text).

    Both are arrays of structs: label, kind, first_word and last_word (from 0).
    """
    names = ["key", "n_words", "phrases", "findings"]
    finding = pa.struct([("label", pa.string()), ("kind", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows = [scanner(x.as_py() or "") for x in batch.column(1)]
            lists = [pa.array([[f._asdict() for f in row[k]] for row in rows], pa.list_(finding)) for k in (1, 2)]
            yield pa.record_batch([batch.column(0), pa.array([row[0] for row in rows], pa.int64()), *lists], names)

    rows = texts.select(key, "text")
    findings = "array<struct<label: string, kind: string, first_word: long, last_word: long>>"
    schema = f"key {rows.schema[0].dataType.simpleString()}, n_words long, phrases {findings}, findings {findings}"
    return rows.mapInArrow(scan, schema).withColumnRenamed("key", key)


def scan_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that every document names.

    One row per row of ``documents``: the number of words and of phrase places,
    where the first and last of these start (null without any), the labels of the phrases,
    all labels, and how sure the surest finding is (0 without any). Null and
    empty texts have no words. Repeated rows stay; other columns are ignored.
    """

    def labels(*arrays: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{x}.label") for x in arrays)))), ",")

    sure = F.create_map(*(F.lit(x) for pair in SURE.items() for x in pair))
    return scanned(documents(spark, tables), "doc_id").select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "findings").alias("labels"),
        F.coalesce(F.array_max(F.transform("findings.kind", lambda k: sure[k])), F.lit(0.0)).alias("score"),
    )
