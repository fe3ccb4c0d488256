"""The main text of web pages, found by a linear-chain conditional random field over a page's blocks.

A page is read into its leaf blocks: the runs of text between block-level tags, each with the tags around it.
Whether a block belongs to the article depends on those tags and their names, on how the text looks, and on
the blocks before and after it.  The field gives each of these a weight, learned from labelled pages by
maximum likelihood, and the Viterbi algorithm finds the most likely labels of a whole page at once.

Training takes a few seconds on one machine, as its labelled pages are a fixed number; pages are then read and
labelled on the executors, each on its own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from ridemart.llm.html_samples import Maker

TRAINING_PAGES = 800
PIECE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:=\s*+"[^"]*"|=\s*+'[^']*'|[^<>])*+)>|<[!?/][^>]*>?|[^<]+|<""", re.S
)
NAME = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile("[a-z]+")
UNREAD = {"script", "style", "title", "template", "textarea", "noscript", "iframe", "svg", "select"}
# Tags that leave the text in them where it is: formulas and what stands in for an embedded object.
PASSED_OVER = {
    "object", "math", "annotation", "annotation-xml", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn",
    "mo", "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub", "msubsup", "msup",
    "mtable", "mtd", "mtext", "mtr", "munder", "munderover", "none", "semantics",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Tags that end an open one of the same kind, up to the tag that holds them.
REPEATED = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}


@dataclass
class Block:
    """A run of text with the names of all tags around it and the share of it that is links."""

    text: str
    around: frozenset[str]
    tag: str
    linked: float


def ends(html: str, name: str) -> dict[int, int]:
    """Where each tag ``name`` starts and where its end tag ends.  Tags without an end tag of their own are left out."""
    found: dict[int, int] = {}
    opened: list[int] = []
    for m in re.finditer(rf"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?){name}(?![\w:-])[^<>]*>?", html, re.S | re.I):
        if m[2] is None:
            continue
        if not m[2]:
            if not (name == "svg" and m[0].endswith("/>")):
                opened.append(m.start())
        elif opened:
            found[opened.pop()] = m.end()
    return found


def blocks(html: str | None) -> list[Block]:
    """The non-empty leaf blocks of a page in order.  Character references are decoded and white space is
    turned into single spaces.  Broken markup is read as far as it makes sense."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    text: list[str] = []
    linked, in_link = 0, 0
    closed: dict[str, dict[int, int]] = {}

    def close() -> None:
        nonlocal linked
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            tag = next((t for t, _ in reversed(stack) if t not in INLINE), "")
            found.append(Block(joined, stack[-1][1], tag, min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    html = html or ""
    at, end = 0, len(html)
    while at < end:
        m = PIECE.match(html, at)
        at = m.end()
        name = m[2]
        if name is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
                if in_link:
                    linked += len(m[0])
            continue
        name = name.lower()
        if name in UNREAD and not m[1]:
            if name in ("script", "style"):
                over = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                at = over.end() if over else end
            else:
                if name not in closed:
                    closed[name] = ends(html, name)
                at = max(at, closed[name].get(m.start(), at))
            continue
        if name in PASSED_OVER or name in UNREAD:
            continue
        if name in EMPTY:
            if name in ("br", "hr"):
                text.append(" ")
            if name == "hr":
                close()
            continue
        if name not in INLINE:
            close()
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth and not (name in INLINE and any(t not in INLINE for t, _ in stack[depth:])):
                del stack[depth:]
        else:
            if name not in INLINE:
                while stack[-1][0] == "p" or stack[-1][0] in INLINE and any(t == "p" for t, _ in stack[-8:]):
                    stack.pop()
                if name in REPEATED:
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in REPEATED[name]:
                            break
                        if stack[i][0] == name:
                            del stack[i:]
                            break
            names = [w for part in NAME.findall(m[3]) for w in WORD.findall("".join(part).lower())] if m[3] else []
            new = {f"<{name}>"} | {f".{w}" for w in names} if name not in INLINE or names else set()
            stack.append((name, stack[-1][1] | new if new else stack[-1][1]))
        in_link = any(t == "a" for t, _ in stack[-6:])
    close()
    return found


def features(block: Block, place: float) -> list[str]:
    """What the field knows of a block; ``place`` is its place on the page from 0 to 1."""
    text = block.text
    size = len(text)
    out = [f"tag {block.tag}", f"size {min(int(math.log2(size)), 9)}", f"links {math.ceil(block.linked * 3)}", f"place {int(place * 4)}"]
    out += ["ends" if text[-1] in ".!?:;\"'»”" else "open", "comma" if ", " in text else "plain"]
    if text[0] == "©":
        out.append("copyright")
    out += block.around
    return out


@dataclass
class Field:
    """Weights of the label 1 over the label 0 by feature, and of each pair of neighbouring labels."""

    weights: dict[str, float] = field(default_factory=dict)
    pairs: list[float] = field(default_factory=lambda: [0.0] * 4)

    def scores(self, found: list[list[str]]) -> list[float]:
        weight = self.weights.get
        return [sum([weight(f, 0.0) for f in fs]) for fs in found]

    def decode(self, found: list[list[str]]) -> list[int]:
        """The most likely labels, by the Viterbi algorithm."""
        a, b, c, d = self.pairs
        zero, one, back = 0.0, 0.0, []
        for i, s in enumerate(self.scores(found)):
            if i:
                from_zero, from_one = zero + a >= one + c, zero + b > one + d
                back.append((not from_zero, not from_one))
                zero, one = max(zero + a, one + c), max(zero + b, one + d)
            one += s
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1] if found else []

    def learn(self, found: list[list[str]], labels: list[int], rate: float, decay: float) -> None:
        """One step up the log likelihood of a page's labels; chances by the forward-backward algorithm."""
        s, p = self.scores(found), self.pairs
        more = lambda x, y: max(x, y) + math.log1p(math.exp(-abs(x - y)))
        n = len(s)
        ahead, behind = [(0.0, s[0])], [(0.0, 0.0)]
        for x in s[1:]:
            zero, one = ahead[-1]
            ahead.append((more(zero + p[0], one + p[2]), more(zero + p[1], one + p[3]) + x))
        for x in reversed(s[1:]):
            zero, one = behind[-1]
            behind.append((more(p[0] + zero, p[1] + x + one), more(p[2] + zero, p[3] + x + one)))
        behind.reverse()
        total = more(*ahead[-1])
        for i in range(n):
            slope = labels[i] - math.exp(ahead[i][1] + behind[i][1] - total)
            for f in found[i]:
                w = self.weights.get(f, 0.0)
                self.weights[f] = w + rate * (slope - decay * w)
            if i:
                for k in range(4):
                    now = s[i] if k % 2 else 0.0
                    chance = math.exp(ahead[i - 1][k // 2] + p[k] + now + behind[i][k % 2] - total)
                    self.pairs[k] = p[k] + rate * 0.2 * ((labels[i - 1] * 2 + labels[i] == k) - chance)


def read(html: str | None) -> tuple[list[Block], list[list[str]]]:
    found = blocks(html)
    return found, [features(b, i / len(found)) for i, b in enumerate(found)]


@lru_cache(maxsize=2)
def trained(pages: int = TRAINING_PAGES, seed: int = 1, epochs: int = 5) -> Field:
    """A field trained on ``pages`` labelled pages."""
    maker, data, out = Maker(seed), [], Field()
    for _ in range(pages):
        html, labelled = maker.page()
        found, known = read(html)
        truth = {" ".join(text.split()): label for text, label in labelled}
        data.append((known, [truth.get(b.text, 0) for b in found]))
    for epoch in range(epochs):
        for known, labels in data:
            if known:
                out.learn(known, labels, 0.2 / (1 + epoch), 3e-4)
    return out


def main_text(html: str | None, model: Field) -> str:
    """The article's blocks, joined by line ends; empty if there are none."""
    found, known = read(html)
    return "\n".join(b.text for b, label in zip(found, model.decode(known)) if label) if found else ""


def extract(pages: DataFrame, model: Field | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html): the main text and its
    length in characters.  A null or empty page, or one without an article, has empty text."""
    model = model or trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), model) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
