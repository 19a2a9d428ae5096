"""Fingerprints, archive conversion and vector search against plain versions."""

import hashlib

import numpy as np
import pytest

from vitrine.llm import archives, fingerprints, vector_search


def test_fingerprints_locate_edits():
    text = "\n".join(f"paragraph {i} has some words of its own" for i in range(40))
    edited = text.replace("paragraph 17 has", "paragraph 17 had")
    a, b = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert a != b and fingerprints.changed_paragraphs(a, b) == [17]
    assert 0.95 < fingerprints.likeness(a, b) < 1
    assert fingerprints.likeness(a, fingerprints.fingerprint(text)) == 1


def test_comparison_with_the_next_document(spark):
    texts = {i * 3: f"document {i} " * (i % 9) for i in range(50)} | {1: None, 2: "é" * 9}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, range string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 4] + other[:len(text) // 4]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprints.fingerprint(text)
    odd = spark.createDataFrame([(None, "a"), (4, "b"), (4, "b")], "doc_id long, text string")
    assert fingerprints.compare_with_edits(odd).count() == 3
    assert fingerprints.compare_with_edits(odd.limit(0)).count() == 0


ONE = (b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain 77\n1 0 Example\n"
       b"URL IP-address Archive-date Content-type Archive-length\n\n")
TWO = (b"filedesc://b.arc 0.0.0.0 20240101000000 text/plain 200 - - 0 b.arc 124\n2 0 Example\n"
       b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n")


def test_archive_round_trip(spark, workdir):
    body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" * 9
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    first = ONE.replace(b" 77\n", b" %d\n" % (len(ONE) - ONE.index(b"\n") - 1))
    second = TWO.replace(b" 124\n", b" %d\n" % (len(TWO) - TWO.index(b"\n") - 1))
    first += b"http://a/x y 1.2.3.4 20200102030405 text/html %d\n" % len(http + body) + http + body + b"\n"
    first += b"http://a/empty 1.2.3.4 2020 text/html 0\n\n"
    second += b"http://b/ 1.2.3.4 20210102030405 text/html 200 - - 9 b.arc %d\n" % len(http + body) + http + body
    for name, data in (("a.arc", first), ("b.arc", second)):
        with open(f"{workdir}/{name}", "wb") as out:
            out.write(data)
    records = archives.read_arc(spark, f"{workdir}/*.arc")
    assert [(r.url, r.status) for r in records.orderBy("url").collect()] == [
        ("http://a/empty", None), ("http://a/x y", None), ("http://b/", "200")]
    archives.write_warc(records, f"{workdir}/warc")
    a_empty, a, b = archives.read_warc(spark, f"{workdir}/warc").orderBy("url").collect()
    assert (a.type, bytes(a.payload), a.date) == ("response", body, "2020-01-02T03:04:05Z")
    assert (b.type, bytes(b.payload), b.refers_to) == ("revisit", b"", a.record_id)
    assert a.payload_digest == b.payload_digest == f"sha256:{hashlib.sha256(body).hexdigest()}"
    assert (bytes(a_empty.payload), a_empty.date) == (b"", "2020-01-01T00:00:00Z")
    full = archives.resolve_revisits(archives.read_warc(spark, f"{workdir}/warc")).orderBy("url").collect()
    assert [(r.payload_bytes, r.payload_sha256) for r in full] == [
        (len(p), hashlib.sha256(p).hexdigest()) for p in (b"", body, body)]
    assert full[2].response.url == "http://a/x y" and full[1].response is None
    with pytest.raises(ValueError):
        list(archives.arc_records(b"no header line\n"))


def test_search_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 50)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    rng = np.random.default_rng(0)
    rows = {i: [float(x) for x in rng.integers(-3, 4, 4) / 2] for i in range(300)}
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    vectors = vector_search.whole_vectors(table)
    got = vector_search.top_matches(vectors.where("id % 10 = 0"), vectors, k=5).collect()
    ids, matrix = np.array(list(rows)), np.floor(1024 * np.array(list(rows.values()))).astype(int)
    expected = []
    for q in ids[ids % 10 == 0]:
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(expected)
    assert vector_search.top_matches(vectors.limit(0), vectors).count() == 0
    assert vector_search.top_matches(vectors.limit(0), vectors.limit(0)).count() == 0
