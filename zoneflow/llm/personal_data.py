"""Personal data found by labelers that judge each other.

Patterns propose spans of text.  Four labelers vote on each: its shape, its
check digits, lists of known prefixes and endings, and the words before it.
None is right always, and nobody has labelled the corpus; how often the votes
agree over all documents tells how far each labeler can be trusted
(expectation-maximisation).  A classifier trained on the resulting
probabilities then judges the spans by their looks.

Spans that meet a strict pattern and its check are personal data in any case.
The classifier decides on looser forms: addresses with the @ spelled out, phone
numbers without country code, and account numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.session import materialize

# Strict kinds first, in the order in which spans are listed.
STRICT = ["email", "ip", "card", "phone"]
KINDS = [*STRICT, "spelled_email", "local_phone", "account"]
# Probability from which a loose span counts as personal data.
ACCEPT = 0.9

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
AT = re.compile(r"\x20?[(\[]\x20?at\x20?[)\]]\x20?", re.I)
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?)[A-Za-z0-9-]++)++", re.I)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.,-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Known endings of addresses, first digits of payment cards, and countries with
# international account numbers.
ENDINGS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "us", "ch", "at", "be"}
CARD_STARTS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)")
ACCOUNT_COUNTRIES = {"AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE"}
# Words before a span that speak for or against personal data.
FOR = re.compile(r"\b(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|card|visa|account|iban|address|reach|write"
                 r"|telefon|konto|karte|anrufen|téléphone|appelez|compte|carte|teléfono|llame|cuenta|tarjeta)\b", re.I)
AGAINST = re.compile(r"\b(?:version|order|invoice|isbn|part|serial|ticket|id|no|nr|token|hash|key|build|page)\b", re.I)
CONTEXT = 40


class Span(NamedTuple):
    """A proposed span.  ``votes`` has one digit per labeler: 0 against, 1 no
    opinion, 2 for.  ``looks`` holds small numbers that describe it."""

    kind: int
    start: int
    end: int
    strict: bool
    votes: str
    looks: list[int]


def passes_luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check digits of international account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, leftmost first and without overlap."""
    free, at = 0, text.find("@")
    while at >= 0:
        if found := DOMAIN.match(text, at + 1):
            start = local_part(text, at, free)
            if start < at:
                free = found.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def local_part(text: str, at: int, free: int) -> int:
    """Start of the address whose name ends at ``at``, not before ``free``."""
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    return start


def proposals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Spans by kind, and whether each passes its kind's check."""
    for start, end in addresses(text):
        yield "email", start, end, True
    for m in IP.finditer(text):
        yield "ip", *m.span(), all(
            len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19:
                yield "card", *m.span(), passes_luhn(digits)
    for m in PHONE.finditer(text):
        yield "phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15
    if "(" in text or "[" in text:
        for m in AT.finditer(text):
            if found := SPELLED_DOMAIN.match(text, m.end()):
                start = local_part(text, m.start(), 0)
                if start < m.start():
                    yield "spelled_email", start, found.end(), True
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span(), True
    for m in ACCOUNT.finditer(text):
        yield "account", *m.span(), passes_mod_97(m[0].replace(" ", ""))


def known(kind: str, span: str) -> int:
    """Vote of the lists of known prefixes and endings."""
    if kind in ("email", "spelled_email"):
        return 2 if re.split(r"[^A-Za-z0-9]+", span.rstrip(")]"))[-1].lower() in ENDINGS else 0
    if kind == "account":
        return 2 if span[:2] in ACCOUNT_COUNTRIES else 0
    digits = re.sub("[^0-9.]" if kind == "ip" else "[^0-9]", "", span)
    if kind == "ip":
        return 0 if digits.startswith(("0.", "127.", "255.")) else 1
    if len(set(digits)) < 3:
        return 0
    if kind == "card":
        return 2 if CARD_STARTS.match(digits) else 0
    return 0 if kind == "local_phone" and digits[0] in "01" else 1


def judged(text: str, kind: str, start: int, end: int, passed: bool) -> Span:
    """A proposal with its votes and looks."""
    span, before, after = text[start:end], text[start - 1:start], text[end:end + 1]
    words = text[max(0, start - CONTEXT):start]
    free = not (before.isalnum() or after.isalnum())
    marks = len(set(span) & set(" ()-"))
    shape = 2 if free and span.count("(") == span.count(")") else 0
    context = 1 + bool(FOR.search(words)) - bool(AGAINST.search(words))
    checked = (2 if kind in ("ip", "card", "phone", "account") else 1) if passed else 0
    looks = [KINDS.index(kind), min(len(span) // 6, 6), min(marks, 3), int(free), int(passed), context]
    return Span(KINDS.index(kind), start, end, passed and kind in STRICT,
                f"{shape}{checked}{known(kind, span)}{context}", looks)


LOOKS = [len(KINDS), 7, 4, 2, 2, 3]


def spans_of(text: str | None) -> list[Span]:
    """All proposals of a whole text by kind, then start.  Loose spans that
    overlap strict ones are left out."""
    found = [judged(text, *p) for p in proposals(text or "")]
    taken = sorted((s.start, s.end) for s in found if s.strict)
    starts = np.array([t[0] for t in taken], np.int64)
    # Strict spans of different kinds may overlap; the furthest end so far decides.
    reach = np.maximum.accumulate(np.array([t[1] for t in taken], np.int64)) if taken else starts

    def overlaps(s: Span) -> bool:
        k = np.searchsorted(starts, s.end)
        return k > 0 and reach[k - 1] > s.start

    return sorted(s for s in found if s.strict or not overlaps(s))


def reliabilities(votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each pattern of votes marks personal data.

    Alternates between judging the patterns by the labelers' accuracies and
    estimating these from the judgements, starting from the majority.  A
    labeler's accuracy is how often its votes are right where it has an
    opinion; each kind has its own share of true spans.  Pseudo-counts stand
    for labelers that are mostly right and for even shares.
    """
    agrees, opinion = (votes == 2).astype(float), votes != 1
    truth = 1 / (1 + np.exp(-(votes - 1.0).sum(axis=1)))
    for _ in range(rounds):
        right = np.where(agrees == 1, truth[:, None], 1 - truth[:, None]) * opinion * counts[:, None]
        accuracy = (right.sum(axis=0) + 8) / ((opinion * counts[:, None]).sum(axis=0) + 10)
        share = (np.bincount(kinds, counts * truth, len(KINDS)) + 5) / (np.bincount(kinds, counts, len(KINDS)) + 10)
        log_odds = (votes - 1) @ np.log(accuracy / (1 - accuracy)) + np.log(share / (1 - share))[kinds]
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return truth


def fit_classifier(looks: np.ndarray, truth: np.ndarray, counts: np.ndarray, steps: int = 25) -> list[np.ndarray]:
    """Logistic regression of ``truth`` on ``looks``: one weight for each value
    of each look.  Newton steps with a ridge penalty."""
    x = np.hstack([np.eye(size)[column] for size, column in zip(LOOKS, looks.T)])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return np.split(weights, np.cumsum(LOOKS)[:-1])


def score(looks: Column, weights: list[np.ndarray]) -> Column:
    """Probability that a span with these looks is personal data."""
    total = sum(F.element_at(F.array(*map(F.lit, w.tolist())), looks[k] + 1) for k, w in enumerate(weights))
    return 1 / (1 + F.exp(-total))


SPANS = "array<struct<kind:int,start:int,end:int,strict:boolean,votes:string,looks:array<int>>>"


def find_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Personal data of every whole text of ``documents``.

    Returns ``key`` and ``spans``, an array of structs (kind, start, end in code
    points, strict, score) ordered by kind, then start; one row per input row.
    All strict spans are kept, looser ones from a score of ``ACCEPT``.  Null and
    empty texts have none; repeated and null keys keep their rows.  An empty
    table gives no rows.

    Labelers are judged by all documents: what reaches the driver is one count
    for each combination of votes and looks, some thousands at most.
    """
    rows = documents.select(F.col(key).alias("key"), "text")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in spans_of(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(found, SPAN_TYPE)], ["key", "spans"])

    found = materialize(rows.mapInArrow(scan, f"key {rows.schema['key'].dataType.simpleString()}, spans {SPANS}"))
    seen = (found.select(F.explode("spans").alias("s")).groupBy("s.votes", "s.looks").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("votes", "looks").collect())
    spans = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end"), s["strict"].alias("strict"), score(s["looks"], classifier(seen)).alias("score")))
    return found.select(F.col("key").alias(key), F.filter(
        spans, lambda s: s["strict"] | (s["score"] >= ACCEPT) & ~s["kind"].isin(STRICT)).alias("spans"))


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
                                ("votes", pa.string()), ("looks", pa.list_(pa.int32()))]))


def classifier(seen: list) -> list[np.ndarray]:
    """Weights of the span classifier from counts (votes, looks, n)."""
    if not seen:
        return [np.zeros(size) for size in LOOKS]
    votes = np.array([[int(v) for v in r.votes] for r in seen])
    looks, counts = np.array([r.looks for r in seen]), np.array([float(r.n) for r in seen])
    return fit_classifier(looks, reliabilities(votes, looks[:, 0], counts), counts)
