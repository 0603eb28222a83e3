"""Conversation repair, the audit of filters and the quality model against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm import conversations, filter_audit, quality
from pricelens.llm.shingles import text_bytes
from pricelens.llm.storage import stored, with_row_key
from pricelens.llm.text_counts import text_counts

import pyarrow as pa

TURNS = "conv_id bigint, turn bigint, role string, text string, place string"
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
INSERTIONS = [tuple(x) for n in range(3) for x in itertools.product("ua", repeat=n)]


def _cheapest(letters):
    """The least (cost, audit) of all ways to edit a few turns, by trying them all."""
    best = None
    for gaps in itertools.product(INSERTIONS, repeat=len(letters) + 1):
        for edits in itertools.product("DKua", repeat=len(letters)):
            cost, audit, roles = 2 * len(gaps[0]), "I" * len(gaps[0]), "".join(gaps[0])
            for letter, edit, gap in zip(letters, edits, gaps[1:]):
                if edit != "D" and letter in "0123":
                    break
                cost += {"D": 3, "K": 0}.get(edit, 2) + (edit != "D" and letter.isupper()) + 2 * len(gap)
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
                roles += {"D": "", "K": letter.lower()}.get(edit, edit) + "".join(gap)
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


@pytest.mark.parametrize("length", [0, 1, 2])
def test_repairs_are_the_cheapest_of_all(length):
    for letters in itertools.product("suaxSUA0", repeat=length):
        assert conversations.cheapest_repair("".join(letters)) == _cheapest(letters), letters


def test_repair_of_longer_conversations():
    assert conversations.cheapest_repair("suua") == _cheapest("suua")
    assert conversations.cheapest_repair("ua" * 3000) == (0, "K" * 6000)
    assert conversations.cheapest_repair("u" * 4000) == (4000, "KR" * 2000)


def _repaired(spark, rows):
    turns = spark.createDataFrame([(*row, "x") for row in rows], TURNS)
    plans, places = conversations.repair_plans(turns)
    repaired = conversations.repaired_turns(turns, plans, places)
    lines = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id is not None, r.conv_id or 0, r.position)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(found).encode()).hexdigest() for i, found in lines.items()}
    return {r.conv_id: r for r in plans.collect()}, lines


def test_repaired_turns_and_odd_rows(spark):
    plans, lines = _repaired(spark, [
        (1, 2, "assistant", "Fine."), (1, 0, "system", "Be kind."), (1, 1, "user", "How are you?"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "Still there"),
        (3, None, None, None), (3, 5, "user", " \t"),
        (None, 1, "assistant", "Hello."), (4, None, "tool", "x" * 100_000 + "."), (4, 7, "assistant", "Done.\n"),
    ])
    assert lines[1] == ["system:Be kind.", "user:How are you?", "assistant:Fine."] and plans[1].audit == "KKK"
    assert lines[2] == ["user:Hi.", "assistant:Still there"]
    assert (plans[2].audit, plans[2].cost, plans[2].gaps, plans[2].duplicate, plans[2].truncated, plans[2].illegal) == ("KDR", 6, 2, 1, 1, 2)
    assert 3 not in lines and (plans[3].audit, plans[3].blank, plans[3].gaps) == ("DD", 2, 0)
    assert lines[None] == ["user:", "assistant:Hello."]
    assert lines[4] == ["user:" + "x" * 100_000 + ".", "assistant:Done.\n"] and plans[4].audit == "RK"
    assert _repaired(spark, []) == ({}, {})


def test_a_long_conversation_spans_tasks(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000)]
    random.Random(1).shuffle(rows)
    plans, lines = _repaired(spark, [row for row in rows if row[1] != 2500])
    assert (plans[1].audit, plans[1].gaps) == ("K" * 2500 + "I" + "K" * 2499, 1)
    assert lines[1][2499:2502] == ["assistant:Line 2499.", "user:", "assistant:Line 2501."]


def _texts(seed, count):
    rng = random.Random(seed)
    words = ["a", "A", "é", "Éa", "ß$", "x" * 40, "1.", "漢字", "a b", "-"]
    return [None, "", " ", *(rng.choice([" ", "\n", "\t\x0b"]).join(rng.choices(words, k=rng.randrange(400))) for _ in range(count))]


def test_counts_of_bytes_equal_those_of_characters():
    texts = _texts(1, 60)
    found = text_counts(*text_bytes(pa.array(texts)))
    for i, text in enumerate(text or "" for text in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        expected = (len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall("[#$%&*|]", text)))
        assert tuple(int(found[name][i]) for name in filter_audit.COUNTS) == expected


def test_words_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr("pricelens.llm.text_counts.word_hashes", lambda data, starts, ends: np.zeros(len(starts), np.uint64))
    assert text_counts(*text_bytes(pa.array(["ab ba ab cc", "ab"])))["distinct_words"].tolist() == [3, 1]


def test_filters_in_every_order(spark):
    texts = _texts(2, 40)
    docs = [(i, text, None, [None, "", "s1", "s2"][i % 4], None) for i, text in enumerate([*texts, *texts[:20], "word " * 300])]
    labels = [(i, i % 3 and 1, None if i % 5 == 0 else i % 2) for i in range(0, 60, 2)] + [(4, 0, 0), (None, 1, 1)]
    found = filter_audit.filter_interactions(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}

    marks, rows, seen = {}, [], set()
    for i, good, toxic in labels:
        old = marks.get(i, (0, 0))
        marks[i] = (max(old[0], int(good == 1)), max(old[1], int(toxic == 1)))
    for i, text, _, part, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": text in seen,
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        seen.add(text)
        rows.append((part or "", {letter for letter in fails if fails[letter]}, *marks.get(i, (0, 0))))
    expected, removed_in_all = {}, {}
    for part in {row[0] for row in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = [row for row in rows if row[0] == part], []
            for step, letter in enumerate(order, 1):
                out = [row for row in left if letter in row[1]]
                redundant = sum(letter in row[1] for row in gone)
                left, gone = [row for row in left if letter not in row[1]], gone + out
                alone = sum(row[1] == {letter} for row in rows if row[0] == part)
                expected[part, order, step] = (len(left), len(out), redundant, alone, sum(r[2] for r in out), sum(r[3] for r in out))
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(out)
    assert found == {(p, o, s): (*row, removed_in_all[p, o[s - 1]]) for (p, o, s), row in expected.items()}


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    size = quality.feature_count(())
    model = quality.QualityModel(0.3, rng.normal(size=size), rng.normal(size=(size, 3)) / 5, ())
    numbers, values, at = quality.text_features(*text_bytes(pa.array(["one two Three 3", "", None, "a$ b c"])), [])
    for i, score in enumerate(quality.probabilities(model, numbers, values, at)):
        text = range(at[i], at[i + 1])
        margin = 0.3 + sum(model.weights[numbers[j]] * values[j] for j in text)
        margin += sum(model.factors[numbers[j]] @ model.factors[numbers[k]] * values[j] * values[k] for j, k in itertools.combinations(text, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_quality_on_documents_that_the_model_has_not_seen(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    docs, labels = read("documents"), read("labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels.where("doc_id % 4 > 0"))
    rows = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.label == label] for label in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9
    assert np.mean([g >= 0.7 for g in good]) > 0.95


def test_quality_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", "s", None), (None, "", None, None, 3), (1, "w " * 300_000, None, None, -5)], DOCS)
    labels = spark.createDataFrame([(1, 1), (None, 0), (7, None)], "doc_id bigint, label int")
    for chosen, rate in ((labels, 0.999), (labels.where("label = 5"), 0.5)):
        scored = quality.score_quality(docs, quality.fit_quality(docs, chosen, metadata=("n_chars",))).collect()
        assert len(scored) == 3 and all(r.score == pytest.approx(rate) for r in scored)
    empty = docs.where("doc_id = 5")
    assert quality.score_quality(empty, quality.fit_quality(empty, labels)).count() == 0


def test_row_keys_are_unique_and_stay(spark):
    for rows in (stored(spark.range(1000).repartition(7), "rows"), spark.range(1000).repartition(7)):
        keyed = with_row_key(rows)
        first, again = (dict(keyed.select("row_key", "id").collect()) for _ in range(2))
        assert first == again and len(first) == 1000


@pytest.mark.parametrize("count", [0, 1])
def test_pipeline_runs_on_few_and_no_documents(spark, tmp_path, count):
    text = "The quick brown fox jumps over the lazy dog."
    rows = [(1, text, "en", "s", len(text)), (1, text, "en", "s", 1), (None, None, None, None, None), (2, "12 34", None, "s", 5)]
    spark.createDataFrame(rows if count else [], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)] if count else [], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.start, r.offset) for r in packed] == [(1, 0, 0)] * count
