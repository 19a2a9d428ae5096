"""Sampling targets, and packing against the tokenizer and the lower bound."""

import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from vitrine.llm import mixing, packing, tokens
from vitrine.llm.common import keyed, numbered_documents

SCHEMA = "doc_id long, text string, source string, size int, copies string"


def docs(spark, some):
    return spark.createDataFrame([(i, t, s, 1, "c") for i, t, s in some], SCHEMA)


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_targets_are_shared_by_weight_up_to_the_cap(spark):
    sized = spark.createDataFrame([("a", 100), ("b", 10), ("c", 50), (None, 40)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sized).collect()}
    # Weights 1, 2, 3, 1; b stops at 30, and 170 are shared 1 : 3 : 1.
    assert got == {"a": 34.0, "b": 30.0, "c": 102.0, None: 34.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    some = [(i, "w " * (i % 50 + 1), f"s{i % 3}" if i % 7 else None) for i in range(900)]
    some += [(1, None, "s0"), (2, "", "empty"), (None, "a b", "s1"), (None, "a b", "s1")]
    first = mixing.sample_sources(docs(spark, some)).collect()
    again = mixing.sample_sources(docs(spark, some).repartition(5)).collect()
    assert len(first) == len(some) and sorted(map(str, first)) == sorted(map(str, again))
    taken, targets = Counter(), {}
    for r in first:
        assert 0 <= r.copies <= 3
        taken[r.source_size, r.target] += r.copies * r["size"]
    assert all(abs(words - target) <= 50 for (_, target), words in taken.items())
    mixed = mixing.mix_sources(docs(spark, some))
    assert mixed.columns == docs(spark, some).columns
    assert mixed.count() == sum(r.copies for r in first)
    assert mixing.mix_sources(docs(spark, [])).count() == 0


def test_packing_round_trip(spark):
    texts = ["", None, "one", "<|endoftext|> two  spaces\n\n x", "wörd " * 7000] + [
        f"text {i} " * (i * 7 % 400) for i in range(300)]
    some = [(i, t, None) for i, t in enumerate(texts)] + [(2, "one", None)]
    got = packing.pack_documents(docs(spark, some), ranks()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text, _ in some:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = got[got.doc_id == i].sort_values("piece")
        if i == 2:
            mine = mine[:1]
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 2048).all()
        expected += [(i, zlib.crc32(ids[s:s + n])) for s, n in zip(mine.start, mine.length, strict=True)]
    assert sorted(expected) == sorted(zip(got.doc_id, got.ids_crc32, strict=True))
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 2048
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 2048) + 2
    assert packing.pack_documents(docs(spark, []), ranks()).count() == 0


def test_plan_holds_every_piece():
    rng = np.random.default_rng(0)
    counts = np.bincount(rng.integers(1, 2049, 5000), minlength=2049)
    runs = packing.plan(counts)
    held = Counter()
    for number, lengths in runs:
        assert sum(lengths) <= 2048
        held.update({n: 0 for n in lengths})
        for n in lengths:
            held[n] += number
    assert all(held[n] == counts[n] for n in range(1, 2049))


def test_ids_of_texts_of_any_length(monkeypatch):
    assert len(tokens.token_ids(ranks(), "a" + " " * 2_000_000 + "b")) > 2
    texts = ["a <|endoftext|> b", "", "  Été\r\n\n x", "l'été don't " * 50]
    fast = [tokens.token_ids(ranks(), t) for t in texts]
    monkeypatch.setattr(tokens, "FAST_CHARACTERS", -1)
    assert [tokens.token_ids(ranks(), t) for t in texts] == fast


def test_whole_documents_are_dealt_out_once(spark, capsys):
    # Texts made up for the test; one comes twice, one has no id.
    some = docs(spark, [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d e", "y"), (3, "f", "y")])
    rows, found = keyed(some), keyed(docs(spark, [(1, "a b c", "x"), (None, "d e", "y"), (3, "f", "y")]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = numbered_documents(rows, found.select("doc", "key"))
        found.select("row", "nth").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert capsys.readouterr().out.count("Exchange") == 2  # the documents, and what is joined to them
    assert sorted(r.nth for r in found.collect()) == [1, 1, 1, 2]
