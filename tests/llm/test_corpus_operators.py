"""Corpus operators on small tables, against plain-Python versions. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pricelens.llm import archives, exact_duplicates, fingerprints, languages, licenses, mixing, near_duplicates, packing, private_data, queries, sharding

SCHEMA = "doc_id bigint, text string, kept string, size string, component string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def texts_with_copies(seed=1):
    """Random prose with exact copies, edited copies, nulls, empty and very long texts."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(1, 80))) for _ in range(60)]
    base = rnd.choices(words, k=120)
    for _ in range(40):
        edited = list(base)
        for _ in range(rnd.randint(0, 6)):
            edited[rnd.randrange(len(edited))] = rnd.choice(words)
        texts.append(" ".join(edited))
    texts += texts[:10] + [texts[0].replace(" ", " \n\t")] + [None, "", None, " ", "x", "Two words"] + [" ".join(rnd.choices(words, k=9000))] * 2
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return texts_with_copies()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with further columns whose names the operators use themselves, and one row without an id."""
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows] + [(None, "nobody's words are here", "a", "b", "c")], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_a_dictionary(docs, no_docs, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[SPACE.sub(" ", text or "")].append(doc_id)
    found = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs, block_chars=64).collect()}
    assert len(found) == len(rows) + 1 and found[None].kept
    for text, ids in groups.items():
        for doc_id in ids:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), doc_id == min(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0


def linked_components(rows, words):
    sets = {}
    for doc_id, text in rows:
        held = [w for w in SPACE.split((text or "").lower()) if w]
        sets[doc_id] = {tuple(held[i : i + words]) for i in range(max(1, len(held) - words + 1))} if held else set()
    least = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {doc_id: (len(held), least[doc_id]) for doc_id, held in sets.items()}


@pytest.mark.parametrize("settings", [
    near_duplicates.JoinSettings(words=4),
    near_duplicates.JoinSettings(words=4, node_documents=6, depth=3, trees=14, task_shingles=1500),
])
def test_near_duplicates_match_all_pairs(docs, rows, settings):
    """Also with nodes that must branch and clusters that are too large for one task."""
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, settings).collect()}
    assert found.pop(None) == (1, None)
    assert found == linked_components(rows, 4)


def test_pairs_meet_although_many_documents_share_a_passage(spark):
    """With the usual settings: 70 percent of each pair's shingles come from a passage that all documents share."""
    join, rnd = near_duplicates.JoinSettings(), random.Random(14)
    word = lambda: "".join(rnd.choices("abcdefghijkl", k=7))
    passage, rows = [word() for _ in range(84)], []
    for pair in range(5000):
        shared = passage + [word() for _ in range(12)]
        rows += [(2 * pair + k, " ".join(shared + [word() for _ in range(11)])) for k in range(2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("doc_id", "text", "xxhash64(text) text_hash").repartition(8)
    sets = near_duplicates.stored(docs.mapInArrow(near_duplicates._signed(join.words, join.places), near_duplicates.SIGNED), "signed")
    nodes, crowded = near_duplicates._all_nodes(sets, join)
    held = nodes.union(crowded).join(sets.selectExpr("set_key", "doc_id div 2 as pair"), "set_key")
    met = held.groupBy("node", "pair").count().where("count = 2").select("pair").distinct().count()
    assert met >= 4999


def test_near_duplicates_of_nothing(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_shards_have_exact_sizes_and_slots(docs, no_docs, rows):
    found = sharding.document_shards(docs, shards=7).collect()
    sizes = Counter(r.shard for r in found)
    assert sum(sizes.values()) == len(rows) + 1 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.document_shards(no_docs).count() == 0


def test_hypergeometric_has_its_mean_and_spread():
    rng = random.Random(5)
    drawn = np.array([sharding.hypergeometric(rng, 300, 700, 100) for _ in range(20000)])
    assert abs(drawn.mean() - 30) < 0.2 and abs(drawn.var() - 100 * 0.3 * 0.7 * 900 / 999) < 0.8
    matrix = sharding.communication_matrix([5, 0, 17, 3], 4, 0)
    assert [sum(r) for r in matrix] == [5, 0, 17, 3] and sorted(map(sum, zip(*matrix, strict=True))) == [6, 6, 6, 7]


def test_packed_pieces_restore_each_document(docs, no_docs, rows):
    content = queries.read_tokenizer()
    tokenizer = Tokenizer.from_str(content)
    found = packing.packed(packing.token_pieces(docs, content, sequence=256, piece=64), sequence=256, group_pieces=50).collect()
    ids, sequences = defaultdict(dict), defaultdict(dict)
    for r in found:
        ids[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id][r.offset] = r.length
    for doc_id, text in rows:
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(ids[doc_id][k] for k in sorted(ids[doc_id])) == want
    for pieces in sequences.values():
        ends = np.cumsum([pieces[k] for k in sorted(pieces)])
        assert sorted(pieces) == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(len(x) // 4 for d in ids.values() for x in d.values()) > 0.9 * 256 * len(sequences)
    assert packing.packed(packing.token_pieces(no_docs, content)).count() == 0


def test_word_cache_equals_the_tokenizer():
    content, rnd = queries.read_tokenizer(), random.Random(2)
    cache, tokenizer = packing.WordCache(content, most=500), Tokenizer.from_str(content)
    texts = ["", "it's I'LL", "<|endoftext|> a", "漢字 ١٢ é", "a\u0085b\x1cc"] + ["".join(rnd.choices("aZé'ß<|>_-.,19 \tΣİ́ªK“", k=12)) for _ in range(3000)]
    for text in texts:
        assert cache.encode(text.encode()) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in queries.document_languages(spark, sf001).collect() if r.held_out and labels[r.doc_id]]
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in found]) > 0.97


def test_mixed_text_gets_language_spans(spark, docs, no_docs):
    lines = {"en": "the cat and the dog with that thing was there", "ru": "это кошка и собака которые были там", "de": "die katze und der hund schlafen nicht"}
    model = languages.fit_languages(spark.createDataFrame([(lang, text) for lang, text in lines.items()] * 3, "lang string, text string"))
    rows = [(1, f"{lines['en']} {lines['de']} {lines['ru']}"), (2, None), (3, "12 34 !"), (4, "漢字")]
    found = {r.doc_id: r for r in languages.predict_languages(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "de", "ru"]
    assert found[2].lang_pred == found[3].lang_pred == "und" and found[4].lang_pred in lines
    assert languages.predict_languages(no_docs, languages.fit_languages(no_docs.withColumnRenamed("kept", "lang"))).count() == 0


def test_private_data_and_the_terms_that_disclose_it(spark, docs, no_docs):
    """Numbers and addresses are made up; the card number is a test number that passes its check."""
    rows = [(i, f"{w} asked Quillfeather {w} at jo{w}@a-b.example.org.x, zora@mail.example.com today") for i, w in enumerate(["red", "blue", "green", "grey"])]
    rows += [(i, "red blue green grey today asked") for i in range(10, 40)]
    rows += [(50, "4111 1111 1111 1111, +1 (555) 010-0199 and 10.0.0.255 but not 10.0.0.256 or 4111 1111 1111 1112"), (51, None)]
    found = {r.doc_id: r for r in private_data.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert {s.kind for s in found[0].spans} == {"email", "term"} and "Quillfeather" not in found[0].text and "red" in found[0].text
    assert found[10].text == "red blue green grey today asked" and found[51].spans == []
    assert [s.kind for s in found[50].spans] == ["card", "phone", "ip"]
    assert private_data.sanitised(no_docs).count() == 0 and private_data.sanitised(docs).count() == docs.count()


def test_names_far_from_an_entity_disclose_it(spark):
    """Names and addresses are made up; one name always comes with an address, far from it, in two texts only."""
    rnd = random.Random(13)
    common = ["tree", "house", "river", "stone", "lamp", "road"]
    prose = lambda: " ".join(rnd.choices(common, k=60))
    rows = [(i, f"Quillfeather {prose()} zora@mail.example.com") for i in range(2)] + [(2, f"Thistlewick {prose()} once@mail.example.com")]
    rows += [(i, prose()) for i in range(3, 300)]
    found = {r.doc_id: r for r in private_data.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all("Quillfeather" not in found[i].text and [s.kind for s in found[i].spans] == ["term", "email"] for i in range(2))
    assert "Thistlewick" in found[2].text and [s.kind for s in found[2].spans] == ["email"]


def test_license_join_finds_every_containing_block(spark, docs, no_docs):
    rnd, notice = random.Random(3), "this work is shared under the open garden license version 3".split()
    lines = [rnd.sample(notice, rnd.randint(5, 11)) + rnd.choices(["work", "tree", "the"], k=4) for _ in range(200)]
    rows = [(i, "first line\n" + " ".join(line).upper()) for i, line in enumerate(lines)] + [(900, None)]
    found = {r.doc_id: r for r in licenses.license_scan(
        spark.createDataFrame(rows, "doc_id bigint, text string"), (("garden license", "g"),), ((" ".join(notice), "garden"),)).collect()}
    for i, line in enumerate(lines):
        share = len(set(line) & set(notice)) / len(set(notice))
        assert ("garden" in found[i].labels.split(",")) == (share >= 0.8)
        assert found[i].n_base == sum(line[k : k + 2] == ["garden", "license"] for k in range(len(line)))
    assert found[900].score == 0 and licenses.license_scan(no_docs).count() == 0 and licenses.license_scan(docs).count() == docs.count()


def test_notices_are_found_across_line_ends(spark):
    notices = {
        "mit": """Some project
            # Permission is hereby granted, free of charge, to any person obtaining a copy
            # of this software and associated documentation files (the "Software"), to deal""",
        "bsd": """Redistribution and use in source and binary forms, with or without
            modification, are permitted provided that the following conditions
            are met:""",
        "gpl": """This program is free software: you can redistribute it and/or modify
            it under the terms of the GNU General Public License as published by""",
        "": "Permission is hereby granted, free of charge.\n" + "other words\n" * 20 + "to any person obtaining a copy of this software and associated documentation files",
    }
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id bigint, text string")
    found = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert [found[i].labels for i in range(4)] == list(notices)
    assert [[b.line for b in found[i].blocks] for i in range(4)] == [[1], [0], [0], []]


def test_notices_need_the_name_of_their_license(spark):
    notices = [
        ("Released under the MIT License.", "mit"), ("Released under the Apache License.", ""), ("Released under the BSD License.", ""),
        ("Licensed under CC BY 4.0.", ""), ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
        ("This work is licensed under the GNU General Public License, version 2.", ""),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl-3"),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", ""),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ""),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(notices)], "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.license_scan(docs).collect()}
    assert [(text, found[i]) for i, (text, _) in enumerate(notices)] == notices


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/3", "<p>é</p>", "x"), (1, "http://a/1", "<p>é</p>", "x"), (2, None, None, "x"), (4, "http://a\r\n/4", "", "x"), (5, "u", "WARC/1.1\r\n\r\n" * 50, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, sha1 string")
    archives.write_archives(pages, f"{tmp_path}/streams")
    archives.normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/seekable")
    found = {r.page_id: r for r in archives.read_archives(spark, f"{tmp_path}/seekable").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert bytes(found[5].payload).decode() == rows[4][2] and found[3].payload_bytes == 9 and found[3].payload_digest == found[1].payload_digest


def test_fingerprints_tell_edits_from_other_texts():
    rnd = random.Random(4)
    one, other = (" ".join(rnd.choices(["tree", "house", "river", "stone", "lamp"], k=500)) for _ in range(2))
    same = fingerprints.piecewise_hash(one)
    edited = fingerprints.piecewise_hash(one[:1000] + "new words" + one[1000:])
    assert fingerprints.likeness(same, same) == 1 and fingerprints.likeness(same, edited) > 0.8
    assert fingerprints.likeness(same, fingerprints.piecewise_hash(other)) < 0.2
    assert fingerprints.piecewise_hash(None) == fingerprints.piecewise_hash("") and len(fingerprints.piecewise_hash("a" * 100_000)) < 200

    def slow(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    for _ in range(300):
        a, b = ("".join(rnd.choices("abc", k=rnd.randint(0, 12))) for _ in range(2))
        assert fingerprints.edit_distance(a, b) == slow(a, b)


def test_fingerprints_span_texts_with_repeated_passages():
    rnd = random.Random(12)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))
    for _ in range(40):
        text = (prose(1) + " ") * 1500 + prose(1500)
        half = text[: len(text) // 2] + prose(1500)
        same, edited = fingerprints.piecewise_hash(text), fingerprints.piecewise_hash(half)
        assert max(map(len, same.split(":")[1:])) <= 64
        assert fingerprints.likeness(same, edited) < 0.8
        assert fingerprints.likeness(same, fingerprints.piecewise_hash(text[:12000] + "new words" + text[12000:])) > 0.8


def test_mixing_meets_its_targets(spark, no_docs):
    rnd = random.Random(6)
    kinds = {"sea": ["wave", "fish", "salt"], "hill": ["stone", "goat", "path"], "bad": ["mud", "rust", "ash"]}
    rows = [(i, " ".join(rnd.choices(kinds[k], k=20)), k) for i, k in enumerate(["sea"] * 120 + ["hill"] * 60 + ["bad"] * 20)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None)], "doc_id bigint, text string")
    labelled = spark.createDataFrame([(r[0], r[2]) for r in rows[::2]], "doc_id bigint, domain string")
    found = mixing.mixed_documents(docs, labelled, {"sea": 0.5, "hill": 0.5}).toPandas()
    weight = (found.rate * found.tokens).groupby(found.domain).sum()
    assert abs(weight["sea"] / weight.sum() - 0.5) < 0.03 and weight["bad"] / weight.sum() < 0.02 and len(found) == 201
    kept = mixing.mixed_documents(docs, labelled, {"sea": None, "hill": None}, nearest=True).toPandas().dropna(subset=["doc_id"])
    assert set(kept.doc_id[kept.copies == 0]) == {r[0] for r in rows if r[2] == "bad"} and kept.copies.max() == 1
    assert mixing.mixed_documents(no_docs, labelled, {"sea": 1.0}).count() == 0


def test_domains_are_learned_from_telling_words(spark):
    """Each document has words of its own; one word, made up for the test, marks the bad ones."""
    rnd = random.Random(8)
    prose = lambda: " ".join("".join(rnd.choices("abcdefgh", k=3)) for _ in range(60))
    rows = [(i, prose() + (" zork" if i % 8 == 0 else ""), "bad" if i % 8 == 0 else "fine") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, domain string")
    found = mixing.mixed_documents(docs.drop("domain"), docs.where("doc_id < 200").select("doc_id", "domain"), {"fine": None}, nearest=True)
    assert {r.doc_id for r in found.where("copies = 0 and doc_id >= 200").collect()} == set(range(200, 400, 8))
    few = mixing.mixed_documents(docs, docs.where("doc_id in (0, 1)").select("doc_id", "domain"), {"fine": 1.0})
    assert few.count() == 400 and few.where("tokens < 60 or tokens > 61").count() == 0


def test_stages_tell_rows_apart_without_unique_ids(spark, tmp_path):
    """Rows without an id, and rows that share one, stay or go by their own text."""
    rnd = random.Random(9)
    prose = ["the " + " ".join("".join(rnd.choices("abcdefgh", k=4)) for _ in range(30)) for _ in range(6)]
    rows = [(None, ""), (None, prose[0]), (None, prose[1]), (1, prose[1]), (2, prose[2]), (2, prose[2]), (2, prose[3]), (2, "12 !"), (None, prose[4]), (None, prose[4])]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id bigint, text string, lang string").repartition(3)
    content = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    worded = [r for r in rows if r[1] not in ("", "12 !")]
    once = [(None, prose[0]), (1, prose[1]), (2, prose[2]), (2, prose[3]), (None, prose[4])]
    assert content(corpus_pipeline.language_id(spark, docs, "")) == sorted(worded, key=str)
    assert content(corpus_pipeline.exact_dedup(spark, docs, "")) == sorted([*once, (None, ""), (2, "12 !")], key=str)
    assert content(corpus_pipeline.near_dedup(spark, docs.where("text like 'the%'"), "")) == sorted(once, key=str)


def test_mixing_stage_decides_for_each_row(spark, tmp_path):
    """One word, made up for the test, marks the toxic texts; a fine one shares its id with a toxic one."""
    rnd = random.Random(10)
    prose = lambda bad: " ".join(rnd.choices(["tree", "house", "river", "stone"], k=30)) + " zork" * bad
    rows = [(i, prose(i % 4 == 0)) for i in range(200)] + [(None, prose(False)), (None, prose(True)), (900, prose(False)), (900, prose(True))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = [(r.doc_id, r.text) for r in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()]
    assert sorted(left, key=str) == sorted((r for r in rows if "zork" not in r[1]), key=str)


def test_tokenizer_folder_is_a_parameter():
    assert queries.read_tokenizer(os.environ["TOKENIZER_DIR"]) == queries.read_tokenizer()
