"""Main text of web pages by a linear-chain conditional random field.

A page is read as a sequence of leaf blocks: stretches of text between
block-level tags.  Each block has features from its ancestors' tags and class
words and from its text (length, share of links, punctuation).  The field scores
labels (around, main) by these features and by which label follows which; it is
trained on labelled pages, and Viterbi's algorithm finds a page's best labels.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.labelled_pages import pages

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?:svg|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"  # these two may be closed at once
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|select|textarea|title|object|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!-)|display\s*:\s*none", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Opening one of these ends an open element of the same set, up to the nearest container.
IMPLIED = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
           "option": ("option",)}
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
                     "table ul figure figcaption".split())
SPACE = re.compile(r"\s+")
WORDS = re.compile(r"[a-z]+")


def blocks(page: str) -> list[tuple[str, tuple[str, ...], float, bool]]:
    """Leaf blocks in page order: (text, features of the open elements, share of link text, marked as main)."""
    out: list[tuple[str, tuple[str, ...], float, bool]] = []
    open_tags: list[tuple[str, frozenset[str], bool]] = []
    text: list[str] = []
    linked, links = 0, 0

    def flush() -> None:
        nonlocal linked
        joined = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if joined and not any("hidden!" in names for _, names, _ in open_tags):
            marks = tuple(sorted(set().union(*(names for _, names, _ in open_tags)))) if open_tags else ()
            near = tuple(f"in:{t}" for t, _, _ in open_tags[-1:])
            out.append((joined, marks + near, linked / len(joined), any(m for _, _, m in open_tags[-1:])))
        text.clear()
        linked = 0

    def piece(a: int, b: int) -> None:
        nonlocal linked
        if b > a:
            text.append(page[a:b])
            linked += (b - a) * (links > 0)

    at = 0
    for m in TOKEN.finditer(page):
        piece(at, m.start())
        at = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m["end"] else 1
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        links = 0
        if m["end"]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    break
            continue
        if tag in CLOSES_P and open_tags and open_tags[-1][0] == "p":
            open_tags.pop()
        for ended in IMPLIED.get(tag, ()):
            if open_tags and open_tags[-1][0] == ended:
                open_tags.pop()
        if tag not in VOID and tag != "head":  # its end may be left out, and nothing in it is text
            open_tags.append((tag, _names(tag, m["attributes"]), "@main" in m["attributes"]))
    piece(at, len(page))
    flush()
    return out


def _names(tag: str, attributes: str) -> frozenset[str]:
    found = {f"<{tag}>"}
    for groups in NAMED.findall(attributes) if attributes else ():
        words = WORDS.findall("".join(groups).lower())
        found.update(f".{w}" for w in words)
    if HIDDEN.search(attributes):
        found.add("hidden!")
    return frozenset(found)


def features(block: tuple[str, tuple[str, ...], float, bool]) -> list[str]:
    text, marks, links, _ = block
    n = len(text)
    return [*marks, "all", f"length {min(6, max(0, n.bit_length() - 3))}", f"links {round(links * 4)}",
            "ends" if text[-1] in ".!?…:;\"”»" else "open", *(["©"] if "©" in text else [])]


class Field:
    """Weights of the features per label, and of one label following another."""

    def __init__(self, labelled: list[str], rounds: int = 100):
        chains = [c for c in map(blocks, labelled) if c]
        names = sorted({f for c in chains for b in c for f in features(b)})
        self.index = {f: i for i, f in enumerate(names)}
        longest = max(map(len, chains))
        x = np.zeros((longest, len(chains), len(names)), np.float32)
        y = np.zeros((longest, len(chains)), np.int64)
        real = np.zeros((longest, len(chains)), bool)
        for k, c in enumerate(chains):
            for t, b in enumerate(c):
                x[t, k, [self.index[f] for f in features(b)]] = 1
                y[t, k], real[t, k] = b[3], True
        self.weights, self.follow = np.zeros((len(names), 2)), np.zeros((2, 2))
        moments = [np.zeros_like(self.weights), np.zeros_like(self.follow)], [np.zeros_like(self.weights), np.zeros_like(self.follow)]
        for r in range(1, rounds + 1):  # Adam on the log-likelihood
            for i, (w, g) in enumerate(zip((self.weights, self.follow), self._slope(x, y, real))):
                g = g / len(chains) - 2e-4 * w
                moments[0][i] += 0.1 * (g - moments[0][i])
                moments[1][i] += 0.001 * (g * g - moments[1][i])
                w += 0.1 * moments[0][i] / (1 - 0.9 ** r) / (np.sqrt(moments[1][i] / (1 - 0.999 ** r)) + 1e-8)

    def _slope(self, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected counts of features and of label pairs, by the forward-backward algorithm."""
        score = (x.reshape(-1, x.shape[2]) @ self.weights.astype(np.float32)).reshape(*y.shape, 2).astype(float)
        steps = len(y)
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            after = np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.follow, axis=1) + score[t]
            ahead[t] = np.where(real[t][:, None], after, ahead[t - 1])
        for t in range(steps - 2, -1, -1):
            before = np.logaddexp.reduce(self.follow + (score[t + 1] + back[t + 1])[:, None, :], axis=2)
            back[t] = np.where(real[t + 1][:, None], before, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        expected = np.exp(ahead + back - total[:, None]) * real[:, :, None]
        slope = np.einsum("tkf,tkl->fl", x, (np.eye(2)[y] * real[:, :, None] - expected).astype(np.float32), optimize=True)
        pairs = np.zeros((2, 2))
        for t in range(1, steps):
            on = real[t]
            joint = ahead[t - 1][:, :, None] + self.follow + (score[t] + back[t])[:, None, :] - total[:, None, None]
            pairs -= np.exp(joint[on]).sum(axis=0)
            np.add.at(pairs, (y[t - 1][on], y[t][on]), 1)
        return slope, pairs

    def label(self, chain: list[tuple]) -> list[int]:
        """The best labels of a page's blocks, by Viterbi's algorithm."""
        best, came = (0.0, 0.0), []
        f00, f01, f10, f11 = self.follow.ravel().tolist()
        for t, block in enumerate(chain):
            known = [self.index[f] for f in features(block) if f in self.index]
            s0, s1 = self.weights[known].sum(axis=0).tolist()
            if t:
                a, b = (best[0] + f00, best[1] + f10), (best[0] + f01, best[1] + f11)
                came.append((int(a[1] > a[0]), int(b[1] > b[0])))
                best = (max(a) + s0, max(b) + s1)
            else:
                best = (s0, s1)
        labels = [int(best[1] > best[0])] if chain else []
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def extract(self, page: str) -> str:
        chain = blocks(page)
        return "\n".join(b[0] for b, main in zip(chain, self.label(chain)) if main)


def train(n_pages: int = 400) -> Field:
    return Field(pages(n_pages))


def extract_main_text(web: DataFrame, column: str = "html", field: Field | None = None) -> DataFrame:
    """Add ``text``, the page's main blocks joined by line ends; empty for null and empty pages and those without any."""
    field = field or train()

    @F.pandas_udf("string")
    def run(raw: pd.Series) -> pd.Series:
        return pd.Series([field.extract(p) if p else "" for p in raw], dtype=object)

    return web.withColumn("text", run(F.col(column)))
