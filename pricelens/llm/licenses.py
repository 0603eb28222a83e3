"""License notices in documents: exact phrases, and runs of words that contain most of a notice template."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, with its label.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

#: Usual notices of licenses, with their labels, the words that name the license, and words that name another one.
TEMPLATES = (
    ("Released under the MIT License.", "mit", "mit"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache-2", "apache 2"),
    ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache-2", "apache 2"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl-3", "gnu general 3", "lesser affero"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gpl", "gnu general", "lesser library affero"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by", "creative commons attribution 4", "noncommercial noderivatives sharealike"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc", "cc by nc"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2", "mozilla 2"),
)

# Lower-cases A-Z and turns every other ASCII character but a-z and 0-9 into a space.
_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()
_LINES = _WORDS[:10] + b"\n" + _WORDS[11:]

#: How many words more than its template a block may have at least, for comment marks, names and insertions.
SLACK = 8


@dataclass(frozen=True)
class Template:
    """A notice's distinct tokens, rarest in the corpus first, and how many of them a block of ``reach`` words must hold.

    The block must have all of ``names`` among them, and none of ``others``.
    """

    label: str
    tokens: tuple[bytes, ...]
    least: int
    reach: int
    names: frozenset[bytes]
    others: frozenset[bytes]

    @property
    def prefix(self) -> tuple[bytes, ...]:
        """Any block with ``least`` of the tokens has one of these."""
        return self.tokens[: len(self.tokens) - self.least + 1]


def token_set(text: str) -> frozenset[bytes]:
    return frozenset(text.encode().translate(_WORDS).split())


def token_counts(docs: DataFrame, tokens: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given tokens stands, over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                found.update(tokens.intersection((text.as_py() or b"").translate(_WORDS).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["token", "n"])

    counted = docs.select("text").mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    return {bytes(row.token): row.n for row in counted.collect()}


def ordered_templates(docs: DataFrame, templates=TEMPLATES, containment: float = 0.8) -> list[Template]:
    """The templates with their tokens in global frequency order."""
    sets = [(token_set(text), len(text.encode().translate(_WORDS).split()), label, [*map(token_set, marks), frozenset(), frozenset()][:2])
            for text, label, *marks in templates]
    vocabulary = frozenset().union(*(tokens for tokens, *_ in sets))
    counts = token_counts(docs, vocabulary)
    order = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    least = lambda tokens: math.ceil(containment * len(tokens) - 1e-9)
    return [Template(label, tuple(t for t in order if t in tokens), least(tokens), size + max(SLACK, size // 2), *marks)
            for tokens, size, label, marks in sets if tokens]


def template_blocks(words: list[bytes], template: Template) -> Iterator[tuple[int, float]]:
    """Blocks of consecutive words that hold enough of a template: where each starts, and its best containment.

    Every run of ``reach`` words is looked at, across line ends. Matching runs that overlap are one block.
    """
    tokens, held, run = frozenset(template.tokens), Counter(), deque()
    start, until, best = 0, -1, 0
    for place, word in enumerate(words):
        if word in template.others:
            run.clear()
            held.clear()
        if word not in tokens:
            continue
        run.append(place)
        held[word] += 1
        while run[0] <= place - template.reach:
            gone = words[run.popleft()]
            held[gone] -= 1
            if not held[gone]:
                del held[gone]
        if len(held) >= template.least and template.names <= held.keys():
            if run[0] > until:
                if best:
                    yield start, best / len(tokens)
                start, best = run[0], 0
            until, best = place, max(best, len(held))
    if best:
        yield start, best / len(tokens)


def matched_templates(words: list[bytes], own: set[bytes], by_prefix: dict[bytes, list[Template]]) -> Iterator[tuple[int, str, float]]:
    """Start, label and containment of each block of a text that holds a template to its threshold.

    ``own`` are the text's distinct words. A template is looked at when they have a token of its prefix, and blocks
    are searched only if they have enough of its tokens.
    """
    for template in dict.fromkeys(t for token in by_prefix.keys() & own for t in by_prefix[token]):
        if template.names <= own and len(own.intersection(template.tokens)) >= template.least:
            for start, share in template_blocks(words, template):
                yield start, template.label, share


def phrase_places(words: list[bytes], phrases: list[tuple[re.Pattern, str]]) -> list[tuple[int, str]]:
    """Where each phrase starts, counted in words, overlaps included."""
    joined, places = b" " + b" ".join(words) + b" ", []
    for pattern, label in phrases:
        word, upto = -1, 0
        for match in pattern.finditer(joined):
            word += joined.count(b" ", upto, match.start() + 1)
            upto = match.start() + 1
            places.append((word, label))
    return places


def license_scan(docs: DataFrame, phrases=PHRASES, templates=TEMPLATES, containment: float = 0.8) -> DataFrame:
    """Finds license phrases and notices in whole texts.

    Words are runs of letters and digits, with A-Z lower-cased and all non-ASCII characters taken as letters. A
    block is a run of consecutive words, half as long again as a template or ``SLACK`` words longer, wherever lines
    end. An exact set-similarity join finds every block that holds at least ``containment`` of a template's distinct
    words: their order by corpus frequency gives each template a short prefix of rare words, one of which any match
    must have, and the text's own words rule out most others before blocks are compared. A template may come with
    words that name its license, which a block must have too, and with words of other licenses' names, which it can't
    hold.

    Reads ``doc_id`` and ``text``. Returns for each row ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (smallest and largest start, null without a phrase), ``base_labels`` and
    ``labels`` (of phrases; of templates too; sorted, joined by commas), ``score`` (1 with a phrase, else the best
    containment found, else 0) and ``blocks`` (label of each matching block and the line it starts in). A null text is empty;
    repeated rows each give a row.
    """
    by_prefix: dict[bytes, list[Template]] = {}
    for template in ordered_templates(docs, templates, containment):
        for token in template.prefix:
            by_prefix.setdefault(token, []).append(template)
    starts = [(b" ".join(text.encode().translate(_WORDS).split()), label) for text, label in phrases]
    blocks_type = pa.list_(pa.struct([("line", pa.int64()), ("label", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(re.compile(b"(?= " + re.escape(text) + b" )"), label) for text, label in starts]
        marks = [text.split()[-1] for text, _ in starts]
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                text = text.as_py() or b""
                words = text.translate(_WORDS).split()
                own = set(words)
                found = phrase_places(words, patterns) if not own.isdisjoint(marks) else []
                best, blocks = {}, []
                if matched := [*matched_templates(words, own, by_prefix)]:
                    ends = [*accumulate(len(line.split()) for line in text.translate(_LINES).split(b"\n"))]
                    blocks = [{"line": line, "label": label} for line, label in sorted({(bisect_right(ends, at), label) for at, label, _ in matched})]
                    for _, label, share in matched:
                        best[label] = max(share, best.get(label, 0.0))
                places, base = [at for at, _ in found], {label for _, label in found}
                rows.append((
                    len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | best.keys())), 1.0 if found else max(best.values(), default=0.0), blocks))
            columns = list(zip(*rows, strict=True)) or [[]] * 8
            kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(), blocks_type)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string,"
        " labels string, score double, blocks array<struct<line: bigint, label: string>>")
