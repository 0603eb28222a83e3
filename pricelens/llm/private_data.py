"""Personal data in documents, and the words around it that would give it away."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "term")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
# A match from the middle of a run of digits would have matched from its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from each @ outwards, in time that follows the text's length."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a position in KINDS) and end of each email, IP address, card and phone number, in order.

    Matches of a kind don't overlap; those of different kinds may. A match that fails its check is dropped.
    """
    spans = [(a, 0, b) for a, b in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 12 <= match.end() - match.start() and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match[0])) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


@dataclass(frozen=True)
class Disclosure:
    """When a term gives a protected entity away.

    The information that a term carries about an entity is their pointwise mutual information, as a share of the
    entity's own information content: 1 if the term only ever stands in texts with the entity, 0 if it tells nothing.
    From ``remove`` on the term is removed, from ``generalise`` on it is replaced by its kind.

    How likely the entity is where the term stands is judged from all texts with the term but one, with the entity's
    overall frequency counted as ``prior`` further texts. So a single meeting tells nothing, and few tell less than many.
    """

    generalise: float = 0.8
    remove: float = 0.95
    prior: float = 0.5


def _mentions(docs: DataFrame) -> DataFrame:
    """The entities of each different text that has any, and all words outside of them: ``text_hash``, ``entities``, ``terms``."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if spans := personal_spans(text):
                    parts, done = [], 0
                    for start, _, end in spans:
                        parts.append(text[done:start])
                        done = max(done, end)
                    rest = " ".join([*parts, text[done:]])
                    rows.append((number, list({text[a:b] for a, _, b in spans}), list({w.lower() for w in _TERM.findall(rest)})))
            kinds = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["text_hash", "entities", "terms"])

    return docs.mapInArrow(meet, "text_hash bigint, entities array<string>, terms array<string>").dropDuplicates(["text_hash"])


def disclosing_terms(texts: DataFrame, mentions: DataFrame, rule: Disclosure) -> DataFrame:
    """Terms that give entities away, from their co-occurrence in whole texts: ``entity``, ``term``, ``share``.

    Copies of a text count once. An entity in a single text has no such terms, as one meeting tells nothing.
    """
    total = texts.select("text_hash").distinct().count()
    met = mentions.select("text_hash", F.explode("entities").alias("entity"))
    recurring = met.groupBy("entity").agg(F.count("*").alias("with_entity")).where("with_entity > 1")
    met = stored(met.join(recurring, "entity"), "met")
    most = met.agg(F.max("with_entity")).first()[0] or 1

    def share(together: F.Column, with_entity: F.Column) -> F.Column:
        rarity = F.greatest(F.lit(total), with_entity + 1) / with_entity
        given = (together - 1 + rule.prior / rarity) / (F.greatest("with_term", together) - 1 + rule.prior)
        return 1 + F.log(F.least(F.lit(1.0), given)) / F.log(rarity)

    terms = mentions.join(met.select("text_hash").distinct(), "text_hash", "left_semi").select("text_hash", F.explode("terms").alias("term"))
    copies = stored(texts.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1"), "copies")
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\P{L}]+"))).alias("term")
    counted = texts.join(copies, "text_hash", "left").select(words, (1 / F.coalesce("copies", F.lit(1))).alias("part"))
    # Counted before the join, so that sums are shuffled, not words.
    counted = counted.groupBy("term").agg(F.round(F.sum("part")).alias("with_term")).join(terms.select("term").distinct(), "term", "left_semi")
    # Words too common to disclose even the most frequent entity go before any pairs are made.
    counted = stored(counted.where(share(F.lit(most), F.lit(most)) >= rule.generalise), "counted")
    pairs = terms.join(counted, "term").join(met, "text_hash").where(share(F.col("with_entity"), F.col("with_entity")) >= rule.generalise)
    pairs = pairs.groupBy("entity", "term", "with_entity", "with_term").agg(F.count("*").alias("together"))
    return pairs.select("entity", "term", share(F.col("together"), F.col("with_entity")).alias("share")).where(F.col("share") >= rule.generalise)


def sanitised(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """Finds personal data in whole texts and masks it, together with the terms that would give it away.

    Emails, IP addresses, card and phone numbers are found by pattern and check. In a document that holds such an
    entity, terms that disclose it (see ``Disclosure``) are masked wherever they stand; other documents keep all
    of their words.

    Reads ``doc_id`` and ``text``. Returns for each row ``doc_id``, ``spans`` (kind, first and end position in code
    points, by position, then kind) and the masked ``text``. A null text counts as empty; repeated rows each give
    a row; further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    mentions = stored(_mentions(texts.select("text_hash", "text")), "mentions")
    terms = disclosing_terms(texts, mentions, rule)
    told = mentions.select("text_hash", F.explode("entities").alias("entity")).join(terms, "entity")
    told = told.groupBy("text_hash", "term").agg(F.max("share").alias("share"))
    told = stored(told.groupBy("text_hash").agg(F.collect_list(F.struct("term", "share")).alias("terms")), "told")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts = [], []
            for text, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                spans, shares = personal_spans(text), {t["term"]: t["share"] for t in terms or ()}
                if shares:
                    spans += [(*m.span()[:1], 4, m.end()) for m in _TERM.finditer(text) if m[0].lower() in shares]
                    spans.sort()
                parts, done = [], 0
                for start, k, end in spans:
                    if start >= done:
                        gone = k == 4 and shares[text[start:end].lower()] >= rule.remove
                        parts += [text[done:start], "" if gone else f"[{KINDS[k]}]"]
                    done = max(done, end)
                texts.append("".join(parts) + text[done:])
                found.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind), pa.array(texts, pa.string())], ["doc_id", "spans", "text"])

    return texts.join(told, "text_hash", "left").select("doc_id", "text", "terms").mapInArrow(
        mask, "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>, text string")
