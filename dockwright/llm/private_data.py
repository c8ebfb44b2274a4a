"""Personal data in texts: exact patterns, and a skip-chain random field for the rest.

Addresses, card and phone numbers with a fixed form are found by pattern and
check digit.  Other private tokens (keys, account numbers, contacts in a loose
form) are labelled by a conditional random field over the tokens that hold a
digit or an ``@``; words without either are always ordinary and only serve as
context.

Neighbouring tokens share a potential, and so do distant occurrences of the same
token: each is linked to the next one that has the same letters and digits.
Tokens inside a pattern match are fixed to its label, so a number that is plainly
a phone number in one place is taken for one elsewhere.  Loopy message passing
brings the labels of a document into agreement.

The field's weights are learned from generated examples by pseudo-likelihood, in
about a second.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: Labels of the random field; the first marks an ordinary token.
LABELS = ("other", "contact", "number", "secret")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
LABEL_OF_PATTERN = {"email": 1, "ip": 1, "card": 2, "phone": 1}
#: Probability from which a token is reported.
CERTAINTY = 0.8
ROUNDS = 12

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# Possessive repeats: none of these can match a shorter text where the longest fails.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

Span = tuple[int, int, str]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(start, end, kind)`` of data in a fixed form, by start and kind; matches of one kind are apart."""
    spans = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for kind, pattern, low, high in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                # A long card match has too many digits; a phone number may be padded to any length.
                digits = "".join(_DIGIT.findall(m[0])) if kind == "phone" or len(m[0]) < 1000 else ""
                if low <= len(digits) <= high and (kind == "phone" or _passes_luhn(digits)):
                    spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


# The nodes of the random field.

_MARK = re.compile(r"[0-9@]\S*")
_EDGE = "\"'`()[]{}<>,;:!?.*#$%&|"
_KEY = re.compile(r"[\W_]+")
_SHAPES = [
    re.compile(p)
    for p in (
        r"[0-9]{1,3}",
        r"[0-9]{4}",
        r"[0-9]{5,7}",
        r"[0-9]{8,12}",
        r"[0-9]{13,19}",
        r"\W?[0-9]{1,3}([.,:/][0-9]{1,3})*\W?",
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}.*",
        r"\(?[0-9]{3}\)?[-.]?[0-9]{3}[-.]?[0-9]{4}|[0-9]{3}[-.][0-9]{4}|\([0-9]{3}\)",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        r"[A-Z]{2}[0-9]{2}[A-Z0-9]{10,30}",
        r".+@.+",
        r"(?=.*[0-9])[0-9a-f-]{24,}",
        r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]{16,}",
        r"[A-Za-z_]+=\S{8,}",
        r"[^\W\d_]+[0-9]{1,3}|[0-9]{1,3}[^\W\d_]+",
    )
]
#: Words before a token that tell what it is.
CUES = {
    "secret": ("password", "passwd", "secret", "token", "key", "apikey", "api_key"),
    "contact": ("phone", "tel", "call", "mobile", "fax", "email", "mail", "contact"),
    "number": ("account", "iban", "card", "ssn", "passport", "iban:", "acct"),
}
_N_FEATURES = len(_SHAPES) + len(CUES) + 1


@dataclass
class Nodes:
    """Tokens of a text that may be private, with their features and links."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _nodes(text: str) -> Nodes | None:
    spans, rows, near, far, last, end = [], [], [], [], {}, 0
    for mark in _MARK.finditer(text):
        start = mark.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        token, before, end = text[start : mark.end()], text[max(0, start - 40) : start].lower().split()[-2:], mark.end()
        core = token.strip(_EDGE)
        if not core:
            continue
        at = start + token.index(core)
        cues = {word.strip(_EDGE + "=") for word in before}
        rows.append([shape.fullmatch(core) is not None for shape in _SHAPES] + [not cues.isdisjoint(c) for c in CUES.values()] + [True])
        if spans and at - spans[-1][1] <= 3:
            near.append((len(spans) - 1, len(spans)))
        key = _KEY.sub("", core).lower()
        if len(key) > 3 and key in last:
            far.append((last[key], len(spans)))
        last[key] = len(spans)
        spans.append((at, at + len(core)))
    if not spans:
        return None
    links = [np.array(pairs, np.int64).reshape(-1, 2) for pairs in (near, far)]
    return Nodes(spans, np.array(rows, float), *links)


@dataclass(frozen=True)
class EntityModel:
    """Weights of token features, and potentials between neighbours and between repeats."""

    features: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def marginals(self, nodes: Nodes, fixed: dict[int, int]) -> np.ndarray:
        """Label probabilities of each node, by loopy message passing."""
        unary = nodes.features @ self.features
        for node, label in fixed.items():
            unary[node] = np.where(np.arange(len(LABELS)) == label, 0.0, -50.0)
        source = np.concatenate([nodes.near[:, 0], nodes.near[:, 1], nodes.far[:, 0], nodes.far[:, 1]])
        target = np.concatenate([nodes.near[:, 1], nodes.near[:, 0], nodes.far[:, 1], nodes.far[:, 0]])
        a, b = len(nodes.near), len(nodes.far)
        table = np.concatenate([np.repeat(self.near[None], 2 * a, 0), np.repeat(self.far[None], 2 * b, 0)])
        back = np.concatenate([np.arange(a) + a, np.arange(a), np.arange(b) + 2 * a + b, np.arange(b) + 2 * a])
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS if len(source) else 0):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            sent = (belief[source] - messages[back])[:, :, None] + table
            new = np.logaddexp.reduce(sent, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        np.add.at(unary, target, messages)
        p = np.exp(unary - unary.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def _example(rng: random.Random) -> tuple[str, dict[str, int]]:
    """A made-up text and the labels of its tokens; tokens not named are ordinary."""

    def some(chars: str, n: int) -> str:
        return "".join(rng.choices(chars, k=n))

    digits, lower, upper = string.digits, string.ascii_lowercase, string.ascii_uppercase
    word = lambda: some(lower, rng.randint(2, 9))
    private = [
        (1, ("phone", "call", ""), lambda: f"{some(digits, 3)}-{some(digits, 3)}-{some(digits, 4)}"),
        (1, ("tel", "mobile", ""), lambda: f"({some(digits, 3)}){some(digits, 3)}-{some(digits, 4)}"),
        (1, ("mail", "email", ""), lambda: f"{word()}@{word()}"),
        (1, ("phone", "call", "tel"), lambda: some(digits, rng.randint(8, 12))),
        (2, ("account", "acct", "card"), lambda: some(digits, rng.randint(8, 19))),
        (2, ("card", "", ""), lambda: some(digits, rng.randint(15, 19))),
        (2, ("ssn", "", ""), lambda: f"{some(digits, 3)}-{some(digits, 2)}-{some(digits, 4)}"),
        (2, ("iban", "", ""), lambda: some(upper, 2) + some(digits, rng.randint(16, 24))),
        (3, ("token =", "key", ""), lambda: "a1" + some("0123456789abcdef", rng.randint(30, 62))),
        (3, ("secret", "key", ""), lambda: "AK1" + some(upper + digits, rng.randint(16, 30))),
        (3, ("", "", "password"), lambda: f"{rng.choice(CUES['secret'])}=b2{some(lower + digits, rng.randint(8, 24))}"),
        (3, ("password", "secret", "key"), lambda: "7x" + some(lower + upper + digits, rng.randint(14, 30))),
    ]
    ordinary = [
        lambda: some("123456789", 1), lambda: some("123456789", rng.randint(2, 7)), lambda: f"{rng.randint(1900, 2050)}",
        lambda: f"{rng.randint(0, 99)}.{rng.randint(0, 99)}", lambda: f"{rng.randint(0, 23)}:{rng.randint(10, 59)}",
        lambda: f"${rng.randint(1, 999)}", lambda: f"{rng.randint(1, 99)},{some(digits, 3)}", lambda: word() + some(digits, 1),
        lambda: f"{rng.randint(1900, 2050)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: some(digits, rng.randint(8, 10)),
    ]
    words, labels, seen = [], {}, []
    for _ in range(rng.randint(3, 12)):
        words += [word() for _ in range(rng.randint(0, 4))]
        if seen and rng.random() < 0.3:
            words.append(rng.choice(seen))
            continue
        if rng.random() < 0.5:
            label, cues, make = rng.choice(private)
            token = make()
            labels[token] = label
            words.append(rng.choice(cues))
        else:
            token = rng.choice(ordinary)()
        words.append(token)
        seen.append(token)
    return " ".join(filter(None, words)), labels


@lru_cache(maxsize=1)
def train_entity_model(examples: int = 1500, steps: int = 300, seed: int = 5) -> EntityModel:
    """Weights that make the labels of generated texts likely, each given its neighbours' labels."""
    rng, n = random.Random(seed), len(LABELS)
    inputs, truth = [], []
    for _ in range(examples):
        text, labels = _example(rng)
        nodes = _nodes(text)
        if nodes is None:
            continue
        y = np.array([labels.get(text[a:b], 0) for a, b in nodes.spans])
        around = np.zeros((2, len(y), n))
        for kind, links in enumerate((nodes.near, nodes.far)):
            for a, b in links:
                around[kind, a, y[b]] += 1
                around[kind, b, y[a]] += 1
        inputs.append(np.hstack([nodes.features, *around]))
        truth.append(y)
    x, y = np.vstack(inputs), np.eye(n)[np.concatenate(truth)]
    w, speed = np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n))
    for _ in range(steps):
        p = np.exp(x @ w - (x @ w).max(axis=1, keepdims=True))
        slope = x.T @ (y - p / p.sum(axis=1, keepdims=True)) / len(x) - 1e-3 * w
        speed = 0.9 * speed + slope
        w += speed
    near, far = w[_N_FEATURES : _N_FEATURES + n], w[_N_FEATURES + n :]
    return EntityModel(w[:_N_FEATURES], (near + near.T) / 2, (far + far.T) / 2)


def model_spans(text: str, known: list[Span], model: EntityModel) -> list[Span]:
    """Private tokens outside the ``known`` spans; neighbours with the same label form one span."""
    nodes = _nodes(text)
    if nodes is None:
        return []
    fixed, at = {}, 0
    ordered = sorted(known)
    for i, (start, end) in enumerate(nodes.spans):
        while at < len(ordered) and ordered[at][1] <= start:
            at += 1
        if at < len(ordered) and ordered[at][0] < end:
            fixed[i] = LABEL_OF_PATTERN[ordered[at][2]]
    p = model.marginals(nodes, fixed)
    spans: list[Span] = []
    for i, (start, end) in enumerate(nodes.spans):
        label = int(p[i].argmax())
        if i in fixed or label == 0 or p[i, label] < CERTAINTY:
            continue
        if spans and i - 1 not in fixed and spans[-1][2] == LABELS[label] and text[spans[-1][1] : start] in (" ", ") ", " ("):
            start = spans.pop()[0]
        spans.append((start, end, LABELS[label]))
    return spans


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: EntityModel | None = None) -> DataFrame:
    """One row per document: ``id``, ``pattern_spans`` and ``spans``, both arrays of ``(start, end, kind)``.

    Positions count code points and ``end`` is exclusive.  ``spans`` holds the
    pattern matches and what the random field adds, by start and kind.  Null and
    empty texts have none; repeated rows and null ids are searched like others;
    further columns are ignored.
    """
    model = model or train_entity_model()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, every = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                known = pattern_spans(text)
                more = model_spans(text, known, model)
                exact.append(known)
                every.append(sorted(known + more, key=lambda s: (s[0], KINDS.index(s[2]))) if more else known)
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans] for spans in part], span) for part in (exact, every)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "pattern_spans", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = "array<struct<start:int,end:int,kind:string>>"
    found = texts.mapInArrow(search, f"id {texts.schema['id'].dataType.simpleString()}, pattern_spans {kind}, spans {kind}")
    return found.withColumnRenamed("id", id_col)
