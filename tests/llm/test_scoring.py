"""Classifiers on held-out texts, and their odd rows. All texts are made up."""

import random

import numpy as np

from vitrine.llm import extraction, quality, toxicity
from vitrine.llm.labels import held_out

WORDS = [a + b for a in "ka lo mi ter sun bel".split() for b in "ra ne to vin dor shi".split()]


def text(rng, extra=()):
    words = [rng.choice(WORDS) for _ in range(rng.randint(20, 300))]
    for word in extra:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_toxicity_learns_from_positives_and_unlabelled():
    rng = random.Random(0)
    insults = ["vile", "rotten", "wretch"]

    def toxic():
        return text(rng, [rng.choice(insults)])

    unlabelled = [toxic() if i % 10 == 0 else text(rng) for i in range(600)]
    model = toxicity.fit([toxic() for _ in range(200)], unlabelled, prior=0.1)
    assert np.mean([model.score(toxic()) >= 0.5 for _ in range(200)]) > 0.95
    assert np.mean([model.score(text(rng)) < 0.5 for _ in range(200)]) > 0.95


def test_quality_finds_a_bad_passage():
    rng = random.Random(1)

    def bad():
        start = text(rng)
        return start + " ".join("$#%" + rng.choice(WORDS).upper() for _ in range(150))

    texts = [bad() if i % 4 == 0 else text(rng) for i in range(800)]
    model = quality.fit(texts[:600], [int(i % 4 > 0) for i in range(600)], epochs=15)
    right = (model.score(texts[600:]) >= 0.3) == [i % 4 > 0 for i in range(600, 800)]
    assert right.mean() > 0.97


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (None, "", 5.0), (2, "x " * 50000, 5.0), (2, "é", 5.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for module, score in ((toxicity, toxicity.score_toxicity), (quality, quality.score_quality)):
        got = score(docs, module.train(docs, labels)).collect()
        assert len(got) == 4 and all(0 <= r.score <= 1 for r in got)
        assert got[0].score == got[1].score
        assert score(docs.limit(0), module.train(docs.limit(0), labels)).count() == 0
    flags = [r[0] for r in docs.select(held_out(docs.doc_id)).collect()]
    assert None not in flags


def test_extraction_of_unseen_layouts(spark):
    rng = random.Random(2)
    texts = ["\n".join(text(rng).capitalize() + "." for _ in range(rng.randint(2, 8))) for _ in range(250)]
    model = extraction.fit(texts[:200], epochs=28)
    pages = list(extraction.layouts(texts[200:], seed=9))
    found = model.label([extraction.features(blocks) for blocks, _ in pages])
    right = np.concatenate([a == (b > 0.5) for a, (_, b) in zip(found, pages, strict=True)])
    assert right.mean() > 0.97
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/'>menu</a></li></ul></nav>"
            "<article><h1>Some head&amp;line</h1><p>First  sentence\nof the text.<p><b>Second</b> one here, too."
            "</article><footer>&copy; site</footer><script>x('<p>')</script></body></html>")
    rows = spark.createDataFrame([(1, page, 1), (2, None, 1), (3, "", 1), (None, "<", 1)],
                                 "page_id long, html string, text int")
    got = [r.text for r in extraction.extract_text(rows, model).collect()]
    assert got[0] == "Some head&line\nFirst sentence of the text.\nSecond one here, too."
    assert got[1:3] == ["", ""]


def test_blocks_after_an_open_head_or_an_empty_svg():
    head = ("<head lang=en><meta charset=utf-8><title>a <b> title</title><!-- <p>no</p> -->"
            "<script>x('<p>no</p><body>')</script><link rel=icon href=/i>")
    for start in (head, head + "</head>", head + "<body>", head + "</head><body>", "<head><title>t<body>",
                  "<head><style>p {}</head><body>"):
        found = extraction.blocks(f"<html>{start}<p>First.<svg class='i' viewBox=\"0 0 1 1\"/> Second.<p>Third.")
        assert [words for _, words in found] == ["First. Second.", "Third."], start
    assert [words for _, words in extraction.blocks(head + "Bare <i>text</i>.")] == ["Bare text."]
    page = "<header>Top</header><p>One <svg><path d='M0'/><text>no</text></svg>two."
    assert [words for _, words in extraction.blocks(page)] == ["Top", "One two."]


def test_rare_insults_count_too():
    """No list of the most telling words would hold all of these 400."""
    rng = random.Random(3)
    insults = [f"{a}{b}gor" for a in WORDS[:20] for b in ("vil", "rot", "wre", "dis", "sna", "gru", "bla", "cro", "fer",
                                                        "hag", "jin", "kru", "lum", "mur", "nar", "pog", "qua", "sli",
                                                        "tro", "zan")]
    toxic = [text(rng, rng.sample(insults, 3)) for _ in range(1200)]
    unlabelled = [text(rng, rng.sample(insults, 3)) if i % 10 == 0 else text(rng) for i in range(1500)]
    model = toxicity.fit(toxic, unlabelled, prior=0.1)
    assert all(model.weights[toxicity.buckets(insult)].sum() > 0 for insult in insults)
    assert np.mean([model.score(text(rng, rng.sample(insults, 3))) >= 0.5 for _ in range(200)]) > 0.9
    assert np.mean([model.score(text(rng)) < 0.5 for _ in range(200)]) > 0.95


def test_late_words_of_a_block_count():
    """An advert (made up for the test) is told from an article by its last words alone."""
    rng = np.random.default_rng(2)

    def block(end):
        return ("div",), " ".join([f"w{i}" for i in rng.integers(0, 9, 40)] + end * 20)

    def pages(number):
        labels = [rng.random(5) < 0.5 for _ in range(number)]
        return [extraction.features([block(["story"] if y else ["discount"]) for y in page]) for page in labels], labels

    plain, late = extraction.features([(("div",), "w " * 40), (("div",), "w " * 40 + "discount " * 20)])
    assert (plain[:-4] != late[:-4]).any() and abs(plain.sum() - late.sum()) < 0.2
    (seen, labels), model = pages(64), extraction.BlockLabeller()
    x, real = extraction._batch(seen)
    target = np.stack(labels, axis=1).astype(np.float32)
    for _ in range(300):
        score, kept = model.forward(x, real)
        for name, slope in model.gradient((score - target) / target.size, kept).items():
            model.weights[name] = model.weights[name] - 2 * slope
    new, expected = pages(40)
    assert np.mean([(a == b).mean() for a, b in zip(model.label(new), expected, strict=True)]) > 0.95


def test_extraction_trains_on_pages_without_text(spark):
    schema = "page_id long, html string"
    for rows in ([], [(None, None), (1, "")], [(None, "<p>One.")] * 3):
        pages = spark.createDataFrame(rows, schema)
        assert extraction.extract_text(pages, extraction.train(pages)).count() == len(rows)
