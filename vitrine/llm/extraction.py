"""Main text of web pages by labelling their blocks in sequence.

A page is a sequence of blocks of text. Each block is described by the tags,
classes and ids around it and by its words, both hashed into short vectors. A
recurrent network (LSTM) reads the sequence in both directions, so that each
block is judged in the context of the whole page, and says whether the block
belongs to the article.

The network is trained on layouts made from the pages' own sentences, with menus,
adverts, notices, comments and so on around and within the article, so the right
labels are known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import read

TRAINING_PAGES = 600
PATH_WIDTH, WORD_WIDTH, HIDDEN = 96, 16, 24
_WIDTH = PATH_WIDTH + WORD_WIDTH + 4
_ATTRIBUTES = r"""(?:[^<>"']|"[^"]*"|'[^']*')*"""
# A head ends at its end tag, which may be left out. It then ends at the first text
# or tag that can't stand in a head.
_HEAD_PARTS = "|".join([
    r"\s+", r"<!--.*?(?:-->|\Z)", r"<title\b(?:(?:[^<]|<(?!/?(?:title|head|body)\b))*+</title\s*>|[^<]*+)",
    *(rf"<{tag}\b.*?(?:</{tag}\s*>|\Z)" for tag in ("script", "style", "noscript", "template")),
    rf"</?(?:head|meta|link|base)(?=[\s/>]){_ATTRIBUTES}>"])
_HEAD = (r"<head(?=[\s/>])[^>]*>(?:[^<]*+(?:<(?!body\b|/?head[\s/>])[^<]*+)*+</head\s*>"
         rf"|(?:{_HEAD_PARTS})*+)")
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|{_HEAD}|<svg\b{_ATTRIBUTES}/>"
    r"|<(script|style|noscript|template|svg|select|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
              "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page, each with the names of what surrounds it.

    Names are tags, and classes and ids with a dot. Unclosed tags end with what
    contains them. White space in a block becomes one space.
    """
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    out, text, links, at = [], [], [], 0

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            path = tuple(name for tag, names in open_tags for name in (tag, *names))
            out.append((path + ("a",) * bool(links), words))
        text.clear()
        links.clear()

    for found in _MARKUP.finditer(page):
        text.append(page[at:found.start()])
        at = found.end()
        closing, tag = found[2], (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a" and not closing:
                links.append(tag)
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if closing:
            depth = next((i for i in reversed(range(len(open_tags))) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
        elif tag not in _VOID:
            if tag in _CLOSED_BY_NEXT and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            names = tuple("." + n.lower() for groups in _NAMES.findall(found[4] or "")
                          for n in re.split(r"[\s_-]+", "".join(groups)) if n)
            open_tags.append((tag, names))
    text.append(page[at:])
    end_block()
    return out


def features(page_blocks: Sequence[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """A row per block: hashed path, hashed words, length and punctuation.

    All words count. From 16 words on they share the same total weight, so that long
    blocks stay on one scale.
    """
    out = np.zeros((len(page_blocks), _WIDTH), np.float32)
    for row, (path, text) in zip(out, page_blocks, strict=True):
        for name in path:
            row[crc32(name.encode()) % PATH_WIDTH] = 1
        words = text.lower().encode("utf-8", "replace").split()
        row[PATH_WIDTH:PATH_WIDTH + WORD_WIDTH] = np.bincount(
            [crc32(word) % WORD_WIDTH for word in words], minlength=WORD_WIDTH) * (1.6 / max(len(words), 16))
        row[-4:] = (min(len(text), 1000) / 1000, min(len(words), 16) / 16,
                    text[-1] in ".!?", min(len(path), 12) / 12)
    return out


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {f"{k}{d}": (rng.normal(0, 0.15, s).astype(np.float32)) for d in (0, 1)
                        for k, s in (("in", (_WIDTH, 4 * HIDDEN)), ("back", (HIDDEN, 4 * HIDDEN)),
                                     ("bias", (4 * HIDDEN,)))}
        self.weights["out"] = rng.normal(0, 0.15, 2 * HIDDEN).astype(np.float32)
        self.weights["shift"] = np.zeros(1, np.float32)

    def _read(self, x: np.ndarray, real: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; ``x`` is time by page by feature."""
        w_in, w_back = self.weights[f"in{way}"], self.weights[f"back{way}"]
        into = x @ w_in + self.weights[f"bias{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x))[::-1 if way else 1]:
            z = into[t] + h @ w_back
            gates = 1 / (1 + np.exp(-np.clip(z[:, :3 * HIDDEN], -30, 30)))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN:])
            before = (h, c)
            c = (f * c + i * g) * real[t]
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            kept.append((t, i, f, o, g, squashed, before))
        return states, kept

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, tuple]:
        sides = [self._read(x, real, way) for way in (0, 1)]
        states = np.concatenate([s for s, _ in sides], axis=2)
        total = states @ self.weights["out"] + self.weights["shift"]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), (x, real, states, [k for _, k in sides])

    def gradient(self, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients from the output errors, back through time."""
        x, real, states, sides = kept
        out = {"out": np.tensordot(error, states, 2), "shift": error.sum(keepdims=True)[0]}
        for way, steps in enumerate(sides):
            w_back = self.weights[f"back{way}"]
            to_z = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            to_back = np.zeros_like(w_back)
            to_h = to_c = 0
            for t, i, f, o, g, squashed, (h, c) in reversed(steps):
                dh = error[t][:, None] * self.weights["out"][way * HIDDEN:(way + 1) * HIDDEN] + to_h
                dc = (dh * o * (1 - squashed ** 2) + to_c) * real[t]
                to_z[t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f),
                                          dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                to_back += h.T @ to_z[t]
                to_h, to_c = to_z[t] @ w_back.T, dc * f
            out |= {f"in{way}": np.tensordot(x, to_z, ([0, 1], [0, 1])), f"back{way}": to_back,
                    f"bias{way}": to_z.sum((0, 1))}
        return out

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        for start in range(0, len(order), 64):  # pages of about equal length together
            some = [i for i in order[start:start + 64] if len(pages[i])]
            if some:
                scores, _ = self.forward(*_batch([pages[i] for i in some]))
                for column, i in enumerate(some):
                    out[i] = scores[:len(pages[i]), column] > 0.5
        return out


def _batch(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), _WIDTH), np.float32)
    real = np.zeros((*x.shape[:2], 1), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i], real[:len(page), i] = page, 1
    return x, real


# Markup around the article's text and around everything else, as sites write it.
_ARTICLES = ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
             '<div class="content">{}</div>', '<div id="main-content">{}</div>',
             '<div class="post-body">{}</div>', '<section class="story">{}</section>',
             '<div class="entry"><div class="text">{}</div></div>', "<div>{}</div>"]
_MENUS = ["<nav><ul>{}</ul></nav>", '<div class="menu"><ul>{}</ul></div>', '<ul id="navigation">{}</ul>',
          '<div class="breadcrumb">{}</div>', "<header><ul>{}</ul></header>"]
_ASIDES = ['<div class="ad">{}</div>', '<div class="advert banner">{}</div>', "<aside><p>{}</p></aside>",
           '<div class="sidebar"><h3>{}</h3></div>', '<div class="cookie-notice"><p>{}</p></div>',
           '<div id="sponsored">{}</div>', '<div class="newsletter"><form>{}</form></div>',
           "<form><p>{}</p></form>", '<div class="related"><li>{}</li></div>',
           '<div class="promo">{}</div>', '<div class="share">{}</div>', '<p class="notice">{}</p>']
_COMMENTS = ['<div class="comments">{}</div>', '<section id="comments">{}</section>',
             '<ol class="comment-list">{}</ol>']
_FOOTERS = ["<footer>{}</footer>", '<div id="footer"><p>{}</p></div>', '<div class="copyright">{}</div>']


def layouts(texts: Sequence[str], seed: int = 0) -> Iterator[tuple[list, np.ndarray]]:
    """For each text, a page with other texts' sentences around it, and its labels."""
    rng = random.Random(seed)
    mark = "\x1a"  # marks the article's words until the page is cut into blocks

    def some(least: int, most: int) -> str:
        words = rng.choice(texts).split()
        start = rng.randrange(max(1, len(words) - most))
        return html.escape(" ".join(words[start:start + rng.randint(least, most)]))

    def other() -> str:
        return rng.choice(_ASIDES).format(some(1, 60))

    for text in texts:
        lines = [f"{mark}{html.escape(line)}" for line in text.split("\n") if line.strip()]
        if not lines:
            continue
        # A title, made of the first words, and then the lines.
        title = " ".join(lines[0].split()[:rng.randint(1, 12)])
        body = [f"<h1>{title}</h1>"] * (rng.random() < 0.7)
        for line in lines:
            kind = rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>",
                                                  "<blockquote>{}</blockquote>"])
            body.append(kind.format(line))
            if rng.random() < 0.06:
                body.append(other())
        links = "".join(f'<li><a href="/">{some(1, 3)}</a></li>' for _ in range(rng.randint(2, 8)))
        page = [f"<header>{some(1, 8)}</header>"] * (rng.random() < 0.4) + [rng.choice(_MENUS).format(links)]
        page += [other() for _ in range(rng.randint(0, 3))] + [rng.choice(_ARTICLES).format("".join(body))]
        if rng.random() < 0.4:
            page.append(rng.choice(_COMMENTS).format("".join(
                f"<p>{some(3, 60)}</p>" for _ in range(rng.randint(1, 5)))))
        page += [other() for _ in range(rng.randint(0, 2))] + [rng.choice(_FOOTERS).format(some(2, 20))]
        found = blocks("<html><body>" + "".join(page) + "</body></html>")
        yield [(path, words.replace(mark, "")) for path, words in found], \
            np.array([mark in words for _, words in found], np.float32)


def fit(texts: Sequence[str], epochs: int = 14, rate: float = 0.01, seed: int = 0,
        steps: int = 120) -> BlockLabeller:
    """Train on layouts of the texts by Adam. Without texts, nothing is learnt.

    Pages of over ``steps`` blocks are learnt in parts of that many.
    """
    examples = [(features(found), labels) for _ in range(2) for found, labels in layouts(texts, seed + _)]
    examples = [(x[i:i + steps], y[i:i + steps]) for x, y in examples for i in range(0, len(x), steps)]
    model, rng, step = BlockLabeller(seed), np.random.default_rng(seed), 0
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for epoch in range(epochs):
        order = sorted(rng.permutation(len(examples)), key=lambda i: len(examples[i][0]) // 8)
        batches = [order[i:i + 32] for i in range(0, len(order), 32)]
        for number in rng.permutation(len(batches)):
            step += 1
            some = [examples[i] for i in batches[number]]
            x, real = _batch([x for x, _ in some])
            target = np.zeros(x.shape[:2], np.float32)
            for i, (_, labels) in enumerate(some):
                target[:len(labels), i] = labels
            score, kept = model.forward(x, real)
            error = (score - target) * real[:, :, 0] / real.sum()
            for k, g in model.gradient(error, kept).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = (model.weights[k] - rate * (1 - epoch / epochs) * first[k]
                                    / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                                    ).astype(np.float32)
    return model


def train(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
          most: int = TRAINING_PAGES) -> BlockLabeller:
    """Fit on layouts of the text of at most ``most`` pages, those whose ids have the
    smallest hashes. Only their texts leave the tasks."""
    @F.pandas_udf("string")
    def unlinked(column: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(text for path, text in blocks(page) if "a" not in path)
                          for page in column], dtype=object)

    marked = pages.where(F.col(html_col).isNotNull()).select(
        F.xxhash64(id_col).alias("mark"), F.col(html_col).alias("html"))
    marks = [row[0] for row in marked.select("mark").orderBy("mark").limit(most).collect()]
    if not marks:
        return fit([])
    chosen = marked.where(F.col("mark") <= marks[-1]).limit(most)
    rows = chosen.select("mark", unlinked("html").alias("text")).collect()
    return fit([text for _, text in sorted(map(tuple, rows)) if text])


def extract_text(pages: DataFrame, model: BlockLabeller, html_col: str = "html",
                 out_col: str = "text") -> DataFrame:
    """The input rows with the article's text in ``out_col``, blocks in page order
    joined by line feeds. It is empty for pages that are null, empty or without an
    article. ``out_col`` replaces a column of that name."""
    @F.pandas_udf("string")
    def main_text(column: pd.Series) -> pd.Series:
        found = [blocks(page) for page in column.fillna("")]
        labels = [label for i in range(0, len(found), 512)
                  for label in model.label([features(f) for f in found[i:i + 512]])]
        return pd.Series(["\n".join(text for (_, text), keep in zip(page, label, strict=True) if keep)
                          for page, label in zip(found, labels, strict=True)], dtype=object)

    return pages.withColumn(out_col, main_text(F.col(html_col)))


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
