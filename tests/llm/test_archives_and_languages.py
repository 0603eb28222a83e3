import gzip
import random

import numpy as np
import pytest

from pricelens.llm import archives, languages


def _record(version, fields, block, end=b"\r\n"):
    lines = [version, *fields, f"Content-Length: {len(block)}"]
    return end.join(line.encode() for line in lines) + end * 2 + block


def test_records_of_every_type_stay_as_they_are(spark, tmp_path):
    # Archives made up for this test.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>one</p>"
    records = [
        _record("WARC/1.0", ["WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:info>", "Content-Type: application/warc-fields"], b"software: none\r\n"),
        _record("WARC/1.1", ["warc-type:response", "WARC-Record-ID: <urn:uuid:page>", "WARC-Concurrent-To: <urn:uuid:a>", "WARC-Concurrent-To: <urn:uuid:b>",
                             "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a/", "X-Note: long", "\tvalue"], page),
        _record("WARC/1.0", ["WARC-Type: metadata", "WARC-Record-ID: <urn:uuid:meta>", "WARC-Refers-To: <urn:uuid:page>"], b"WARC/1.0\r\n\r\n\r\n" * 9),
        _record("WARC/1.0", ["WARC-Type: request", "WARC-Record-ID: <urn:uuid:ask>", "Content-Type: application/http"], b"GET / HTTP/1.1\r\n\r\n", b"\n"),
        _record("WARC/1.0", ["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:again>"], b""),
    ]
    source = tmp_path / "streams"
    source.mkdir()
    (source / "mixed.warc.gz").write_bytes(gzip.compress(b"\r\n\r\n".join([*records, b""])))
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))
    archives.normalise_archives(spark, str(source), str(tmp_path / "seekable"))

    whole = (tmp_path / "seekable" / "mixed.warc.gz").read_bytes()
    index = [line.split("\t") for line in (tmp_path / "seekable" / "mixed.warc.gz.index").read_text().splitlines()]
    members = [gzip.decompress(whole[int(offset) : int(offset) + int(length)]) for offset, length, _ in index]
    assert members == [record + b"\r\n\r\n" for record in records]

    found = {r.record_id[10:-1]: r for r in archives.read_archives(spark, str(tmp_path / "seekable")).collect()}
    assert {name: (r.record_type, r.page_id) for name, r in found.items()} == {
        "info": ("warcinfo", None), "page": ("response", None), "meta": ("metadata", None), "ask": ("request", None), "again": ("revisit", None)}
    assert bytes(found["page"].payload) == b"<p>one</p>" and bytes(found["info"].payload) == b"software: none\r\n"
    assert found["meta"].refers_to_record == "<urn:uuid:page>" and found["again"].payload_bytes is None


@pytest.mark.parametrize("stream", [b"GIF89a", b"WARC/1.0\r\nContent-Length: 5\r\n", b"WARC/1.0\r\nContent-Length: 5\r\n\r\nabc", b"WARC/1.0\r\nWARC-Type: x\r\n\r\n"])
def test_damaged_archives_are_refused(stream, tmp_path):
    (tmp_path / "x").write_bytes(stream)
    with (tmp_path / "x").open("rb") as file, pytest.raises(ValueError):
        _, fields = archives.read_head(file)
        list(archives.read_block(file, fields))


def _best_path(scores, switch):
    """The best labels of one text, by trying every step from every language."""
    total, came = scores[0], []
    for row in scores[1:]:
        steps = total[:, None] - switch * (1 - np.eye(len(row)))
        came.append(steps.argmax(0))
        total = steps.max(0) + row
    path = [int(total.argmax())]
    for back in reversed(came):
        path.append(int(back[path[-1]]))
    return path[::-1]


@pytest.mark.parametrize("kinds", [3, 150, 300])
def test_best_path_through_many_languages(kinds):
    rnd = np.random.default_rng(kinds)
    trigrams = rnd.normal(-8, 3, (languages.BUCKETS, kinds)).astype(np.float32)
    model = languages.LanguageModel([f"l{i:03}" for i in range(kinds)], trigrams, np.ones((len(languages.NAMES), kinds), bool))
    words = ["".join(random.Random(i).choices("abcdefgh", k=4)) for i in range(40)]
    texts = [" ".join(rnd.choice(words, n)) for n in (1, 2, 7, 30, 200)] + ["", None]
    path, _, owner, _ = languages.label_words(model, texts)
    for i, text in enumerate(texts[:5]):
        scores = []
        for word in text.split():
            score = trigrams[languages._words([word])[0]].sum(0, dtype=np.float64)
            scores.append(np.maximum(score - score.max() - np.log(np.exp(score - score.max()).sum()), -20))
        assert path[owner == i].tolist() == _best_path(np.array(scores), 6.0)
    assert not (owner >= 5).any()
