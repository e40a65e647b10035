"""Personal data in texts: fixed patterns, completed by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  They
miss what is written differently the second time.  So all tokens that hold a
digit or an @ become nodes of a conditional random field.  Neighbours are
linked, and so are distant tokens of the same text that are alike; message
passing over these links lets what is known of one mention speak for the
others.  Tokens inside a pattern's match keep its kind.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendorscope.llm.common import bounded_sample

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end

#: What an address may hold before its @, and the domain behind it.
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: A run of digits can only begin where no digit stands before it, which keeps long runs cheap.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

INTERESTING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"(?<![\w@.%+-])(?=[^\s0-9@]*+[0-9@])[\w@.%+-]++")
RUN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
#: Neighbouring tokens are linked over at most so many characters, none of them a line break.
GAP = 3
#: A number is taken for one that a pattern matched if it holds that one's last so many digits; what stands before may differ.
SAME_DIGITS = 9


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """All matches of the four patterns, by kind and start; matches that fail a check are dropped."""
    if not INTERESTING.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def shape(token: str, before: str, after: str) -> str:
    """What a token looks like: lengths of its digit runs, letters as ``a``, and the characters around it."""
    runs = RUN.findall(token)
    inner = "@" * ("@" in token) + "mixed" if len(runs) > 9 else "".join(
        f"{min(len(r), 20)}" if r[0].isdigit() else "a" if r[0].isalpha() else r for r in runs)
    return f"{before if before in '+(' else ''}{inner}{after if after in ')' else ''}"


@dataclass
class Graph:
    """The tokens of some texts and the links between them."""

    text: list[int]
    spans: list[tuple[int, int]]
    shapes: list[str]
    known: list[int]  # 0: no pattern matches here, else the number of the kind plus 1
    near: list[tuple[int, int]]
    alike: list[tuple[int, int]]


def graph(texts: list[tuple[str, list[Span]]]) -> Graph:
    """Nodes and links for texts with their pattern matches.

    Alike are tokens with the same four or more digits, or the same letters in
    any case; each is linked to the next one like it, so links grow with the
    tokens and not with their pairs.
    """
    g = Graph([], [], [], [], [], [])
    for number, (text, spans) in enumerate(texts):
        if not INTERESTING.search(text):
            continue
        last: dict[str, int] = {}
        starts = sorted((a, b, k) for k, a, b in spans)
        open_from, end_before = 0, None
        for m in TOKEN.finditer(text):
            a, b = m.span()
            while open_from < len(starts) and starts[open_from][1] <= a:
                open_from += 1
            known = next((k + 1 for s, e, k in starts[open_from : open_from + 4] if s < b and a < e), 0)
            node = len(g.text)
            g.text.append(number)
            g.spans.append((a, b))
            g.shapes.append(shape(m[0], text[a - 1 : a], text[b : b + 1]))
            g.known.append(known)
            if end_before is not None and a - end_before <= GAP and "\n" not in text[end_before:a]:
                g.near.append((node - 1, node))
            end_before = b
            digits = re.sub("[^0-9]", "", m[0])
            like = digits if len(digits) >= 4 else m[0].lower()
            if like in last:
                g.alike.append((last[like], node))
            last[like] = node
    return g


def mentioned_again(g: Graph, text: str, spans: list[Span]) -> list[int]:
    """For each token of ``text`` that no pattern matches but that repeats a matched number: its kind plus 1, else 0."""
    again = [0] * len(g.known)
    numbers = {d: k + 1 for k, a, b in spans if len(d := re.sub("[^0-9]", "", text[a:b])) >= SAME_DIGITS}
    if not numbers or all(g.known):
        return again
    near, digits, owner = set(g.near), "", []
    for node, (a, b) in enumerate(g.spans):
        if g.known[node] or (node - 1, node) not in near:
            digits, owner = digits + " ", [*owner, node]
        if not g.known[node]:
            own = re.sub("[^0-9]", "", text[a:b])
            digits, owner = digits + own, owner + [node] * len(own)
    for number, kind in numbers.items():
        head, tail = number[:-SAME_DIGITS], number[-SAME_DIGITS:]
        at = digits.find(tail)
        while at >= 0:
            more = next((n for n in range(len(head), 0, -1) if digits.endswith(head[-n:], 0, at)), 0)
            for node in owner[at - more : at + SAME_DIGITS]:
                again[node] = kind
            at = digits.find(tail, at + 1)
    return again


@dataclass(frozen=True)
class Field:
    """Potentials as logarithms: by shape and label, and by the labels at both ends of a link."""

    shapes: dict[str, np.ndarray]
    other: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def train(docs: DataFrame, text: str, key: str, max_rows: int = 20_000) -> Field:
    """Estimate the potentials from the pattern matches in a sample of at most about ``max_rows`` texts.

    Every factor is fitted by itself (piecewise training): a shape's potential
    is how often its tokens have each label, a link's how much more often two
    labels meet than chance would have it.  That takes counts alone.

    Where a text repeats a matched number in a form that no pattern matches,
    the second mention is no example of a token without personal data.  For
    links it counts with the number's kind; for its shape half with that and
    half with none, so that the shape alone never decides.
    """
    labels = len(KINDS) + 1
    rows = bounded_sample(docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t IS NOT NULL"), F.col("k"), max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter = Counter()
        for batch in batches:
            for t in batch.column(0).to_pylist():
                spans = pattern_spans(t)
                g = graph([(t, spans)])
                again = mentioned_again(g, t, spans)
                for s, y, other in zip(g.shapes, g.known, again, strict=True):
                    n["shape", s, 0, y] += 0.5
                    n["shape", s, 0, y or other] += 0.5
                kinds = [y or other for y, other in zip(g.known, again, strict=True)]
                n.update(("near", "", kinds[i], kinds[j]) for i, j in g.near)
                n.update(("alike", "", kinds[i], kinds[j]) for i, j in g.alike)
        if n:
            part, what, one, two = zip(*n, strict=True)
            yield pa.RecordBatch.from_pydict({"part": part, "what": what, "one": one, "two": two, "n": [float(x) for x in n.values()]})

    counted = (rows.select("t").mapInArrow(count, "part string, what string, one long, two long, n double")
               .groupBy("part", "what", "one", "two").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    links = {"near": np.ones((labels, labels)), "alike": np.ones((labels, labels))}
    for r in counted:
        if r.part == "shape":
            shapes.setdefault(r.what, np.zeros(labels))[r.two] += r.n
        else:
            links[r.part][r.one, r.two] += r.n
            links[r.part][r.two, r.one] += r.n
    base = 1 + sum(shapes.values(), np.zeros(labels))
    base /= base.sum()
    for part, n in links.items():
        share = n / n.sum()
        links[part] = np.log(share / np.outer(share.sum(axis=1), share.sum(axis=0)))
    return Field({s: np.log((n + 5 * base) / (n.sum() + 5)) for s, n in shapes.items()}, np.log(base), links["near"], links["alike"])


def infer(g: Graph, field: Field, rounds: int = 12, damping: float = 0.3, sure: float = 0.9) -> np.ndarray:
    """The label of every node after ``rounds`` of message passing over all links at once.

    A kind is given only where its probability is at least ``sure``.
    """
    own = np.array([field.shapes.get(s, field.other) for s in g.shapes]).reshape(len(g.shapes), -1)
    known = np.array(g.known, dtype=np.int64)
    fixed = np.flatnonzero(known)
    own[fixed] = -30.0
    own[fixed, known[fixed]] = 0.0
    pairs = np.array(g.near + g.alike, dtype=np.int64).reshape(-1, 2)
    one, two = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    back = np.roll(np.arange(len(one)), len(pairs))  # the message the other way along the same link
    potential = np.tile(np.repeat(np.stack([field.near, field.alike]), [len(g.near), len(g.alike)], axis=0), (2, 1, 1))
    messages = np.zeros((len(one), own.shape[1]))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, two, messages)
        sent = (belief[one] - messages[back])[:, :, None] + potential
        high = sent.max(axis=1, keepdims=True)
        new = np.log(np.exp(sent - high).sum(axis=1)) + high[:, 0]
        messages = damping * messages + (1 - damping) * (new - new.max(axis=1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, two, messages)
    share = np.exp(belief - belief.max(axis=1, keepdims=True, initial=-np.inf))
    return np.where(share.sum(axis=1) <= 1 / sure, belief.argmax(axis=1), 0)


def more_spans(g: Graph, labels: np.ndarray, n_texts: int) -> list[list[Span]]:
    """For each text the spans of labelled tokens that no pattern matched; linked neighbours of one kind are one span."""
    found: list[list[Span]] = [[] for _ in range(n_texts)]
    joined = {j for i, j in g.near if labels[i] == labels[j] and not g.known[i]}
    for node in np.flatnonzero((labels > 0) & (np.array(g.known, dtype=np.int64) == 0)).tolist():
        own, (a, b) = found[g.text[node]], g.spans[node]
        if node in joined and own:
            own[-1] = (own[-1][0], own[-1][1], b)
        else:
            own.append((int(labels[node]) - 1, a, b))
    return found


def find(text: Column, field: Field) -> Column:
    """A struct per text: ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (pattern matches), ``base_sha256`` of
    their spans as written, ``spans`` (with those that the field adds) and ``n_added``.

    Positions count characters, the end exclusive.  Null counts as empty.
    """

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(t or "", pattern_spans(t or "")) for t in texts]
            g = graph(rows)
            more = more_spans(g, infer(g, field), len(rows)) if g.text else [[] for _ in rows]
            yield pd.DataFrame(
                [(*(sum(s[0] == k for s in spans) for k in range(len(KINDS))),
                  sha256(written(spans).encode()).hexdigest(), written(spans + added), len(added))
                 for (_, spans), added in zip(rows, more, strict=True)],
                columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "n_added"])

    return found(text)
