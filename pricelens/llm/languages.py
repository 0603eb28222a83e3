"""Languages of mixed-language text: script ranges, word scores and the best path through them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode ranges of scripts: name, first and last code point.
SCRIPTS = (
    ("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F), ("armenian", 0x0530, 0x058F),
    ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F), ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF),
    ("tamil", 0x0B80, 0x0BFF), ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x3134F),
)
NAMES = sorted({name for name, _, _ in SCRIPTS}) + ["other"]
BUCKETS = 1 << 15
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log probabilities of hashed letter trigrams, by language, and the scripts that each language uses."""

    languages: list[str]
    trigrams: np.ndarray  # BUCKETS x languages
    scripts: np.ndarray  # scripts x languages, true where the language uses the script


@lru_cache(1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, whether it is a letter, and the number of its script."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    script = np.full(0x110000, len(NAMES) - 1, np.uint8)
    for name, first, last in SCRIPTS:
        script[first : last + 1] = NAMES.index(name)
    return letter, script


def _words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """Of many texts: trigram buckets of all letters; where each word starts in them; each word's script and text."""
    letter, script = _letters()
    lowered = [(text or "").lower() for text in texts]
    joined = " ".join(lowered) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    known = letter[points]
    points = np.where(known, points, 32)
    before = np.concatenate(([32], points[:-1]))
    after = np.concatenate((points[1:], [32]))
    at = np.flatnonzero(known)
    codes = (before[at] * 0x9E3779B1 + points[at] * 0x85EBCA77 + after[at] * 0xC2B2AE3D) & 0xFFFFFFFF
    codes = ((codes ^ (codes >> 15)) * 0x2C1B3C6D & 0xFFFFFFFF) >> 17
    starts = np.flatnonzero(before[at] == 32)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    return codes, starts, script[points[at[starts]]], np.searchsorted(ends, at[starts], "right")


def fit_languages(docs: DataFrame, label: str = "lang", most_rows: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learns a model from ``text`` and the label of at most about ``most_rows`` rows, chosen by a hash of the text.

    Rows with a null label or text aren't used. The driver receives counts of hashed trigrams, whose number depends
    on the languages, not on the rows.
    """
    docs = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).cast("string").alias("label"), "text")
    share = min(1.0, most_rows / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, scripts = {}, {}
        for batch in batches:
            for name in pc.unique(batch.column(0)).to_pylist():
                texts = batch.filter(pc.equal(batch.column(0), name)).column(1).to_pylist()
                for first in range(0, len(texts), 200):
                    codes, _, script, _ = _words(texts[first : first + 200])
                    trigrams[name] = trigrams.get(name, 0) + np.bincount(codes, minlength=BUCKETS)
                    scripts[name] = scripts.get(name, 0) + np.bincount(script, minlength=len(NAMES))
        for name in trigrams:
            counts = np.concatenate((trigrams[name], scripts[name]))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["label", "feature", "n"])

    counted = sample.mapInArrow(count, "label string, feature bigint, n bigint").groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted.label.unique())
    counts = np.zeros((BUCKETS + len(NAMES), len(languages)))
    counts[counted.feature.to_numpy(int), [languages.index(x) for x in counted.label]] = counted.n
    trigrams, scripts = counts[:BUCKETS] + smoothing, counts[BUCKETS:]
    return LanguageModel(
        languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), scripts >= 0.001 * np.maximum(1, scripts.sum(0)))


def label_words(model: LanguageModel, texts: list[str | None], switch: float = 6.0) -> tuple[np.ndarray, ...]:
    """The language of each word, as a position in ``model.languages``, on the best path through its text.

    A word scores the log posterior of each language given its trigrams; languages that don't use its script are
    out, unless none does. Each change of language costs ``switch``. Also returns each word's letters, text and
    posterior of its language.
    """
    codes, starts, script, owner = _words(texts)
    count, kinds = len(starts), len(model.languages)
    if not count:
        return np.empty(0, int), np.empty(0, int), owner, np.empty(0)
    scores = np.add.reduceat(model.trigrams[codes], starts, axis=0)
    allowed = model.scripts[script]
    allowed |= ~allowed.any(1, keepdims=True)
    scores = np.where(allowed, scores, -1e9)
    scores -= scores.max(1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(1, keepdims=True))
    scores = np.maximum(scores, -20)

    held = np.bincount(owner, minlength=len(texts))
    order = np.argsort(-held, kind="stable")
    first = (np.cumsum(held) - held)[order]
    longer = len(order) - np.searchsorted(held[order][::-1], np.arange(held.max()), "right")  # texts with over k words
    came = np.zeros((count, kinds), np.min_scalar_type(kinds))
    total, stay = scores[first[: longer[0]]], np.arange(kinds, dtype=came.dtype)
    finals = np.zeros((len(order), kinds), np.float32)
    for k in range(1, len(longer)):
        n = longer[k]
        finals[n : len(total)] = total[n:]
        total = total[:n]
        best = total.argmax(1)
        jump = total[np.arange(n), best] - switch
        at = first[:n] + k
        moved = jump[:, None] > total
        came[at] = np.where(moved, best[:, None], stay)
        total = np.where(moved, jump[:, None], total) + scores[at]
    finals[: len(total)] = total
    path = np.zeros(count, np.int64)
    state = finals.argmax(1)
    for k in range(len(longer) - 1, -1, -1):
        at = first[: longer[k]] + k
        path[at] = state[: longer[k]]
        state[: longer[k]] = came[at, path[at]] if k else 0
    letters = np.diff(np.append(starts, len(codes)))
    return path, letters, owner, np.exp(scores[np.arange(count), path])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicts the main language of each text and its language spans.

    Reads ``doc_id`` and ``text``, whole. Returns for each row ``doc_id``, ``lang_pred`` (the language with the most
    letters), ``score`` (share of those letters times the mean posterior of their words, 0 to 1) and ``spans``
    (array of language and number of words, in order). A null text, one without a letter, or a model that has learned
    nothing give ``und``, score 0 and no spans. Ties go to the first language in sort order.
    """
    schema = "doc_id bigint, lang_pred string, score double, spans array<struct<lang: string, words: bigint>>"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = len(model.languages)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            order = sorted(range(len(texts)), key=lambda i: len(texts[i] or ""))  # texts of like length share their steps
            first = 0
            while first < len(order):
                last, size = first, 0
                while last < len(order) and (last == first or size + len(texts[order[last]] or "") <= 1 << 20):
                    size += len(texts[order[last]] or "")
                    last += 1
                rows, first = order[first:last], last
                found = [(UNKNOWN, 0.0, [])] * len(rows)
                if kinds:
                    path, letters, owner, sure = label_words(model, [texts[i] for i in rows])
                    cells = owner * kinds + path
                    by = np.bincount(cells, letters, len(rows) * kinds).reshape(-1, kinds)
                    trust = np.bincount(cells, letters * sure, len(rows) * kinds).reshape(-1, kinds)
                    main, total = by.argmax(1), by.sum(1)
                    change = np.flatnonzero(np.diff(cells, prepend=-1))
                    spans = [[] for _ in rows]
                    for text, lang, words in zip(owner[change].tolist(), path[change].tolist(), np.diff(np.append(change, len(cells))).tolist(), strict=True):
                        spans[text].append({"lang": model.languages[lang], "words": words})
                    found = [(model.languages[m], float(min(1, trust[i, m] / total[i])), spans[i]) if total[i] else found[i] for i, m in enumerate(main.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array([x[0] for x in found], pa.string()),
                    pa.array([x[1] for x in found], pa.float64()),
                    pa.array([x[2] for x in found], pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))),
                ], ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(predict, schema)
