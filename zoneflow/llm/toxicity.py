"""Toxicity scores from a weighted grammar of clauses.

Words become symbols: insults (with a weight), threats, targets, negations and
verbs of reported speech.  Five small transducers rewrite the symbols one after
another: reported speech quotes what follows, a negation denies it, a target has
the next insult aimed at it, a threat needs someone to threaten, and the last one
names what is left of the insults.  Composed into one table they read a text in a
single pass.  A document's score weighs its matched clauses, not its isolated
words.  Insults of any language are learned as word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Labelled documents used for fitting, at most.
MAX_LABELLED = 20_000
REJECT_SCORE = 0.3
# Word beginnings considered as insults have this many letters; shorter words count whole.
STEM_LETTERS = range(4, 12)
MAX_STEMS = 2_000
# Toxic documents hold an insult at least this many times as often as others.
MIN_RATIO = 8.0

INSULTS = {"idiot", "moron", "imbecile", "scum", "bastard", "asshole", "loser", "pathetic", "worthless", "disgusting"}
THREATS = {"kill", "murder", "strangle", "stab", "shoot", "slaughter", "behead", "drown", "töten", "tuer", "matar"}
# Weight of a threat, that of a strong insult.
THREAT_WEIGHT = 5.0
TARGETS = {"you", "your", "youre", "he", "she", "him", "her", "they", "them", "these", "those", "this", "that",
           "du", "ihr", "sie", "tu", "vous", "il", "elle", "usted", "ustedes", "él", "ella"}
NEGATIONS = {"not", "no", "never", "neither", "nor", "without", "isnt", "arent", "dont", "doesnt", "wont",
             "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca", "ni"}
REPORTS = {"said", "says", "called", "calls", "wrote", "writes", "quoted", "quotes", "reported", "allegedly",
           "sagte", "nannte", "dit", "appelé", "dijo", "llamó"}
# How many words a negation or a target reaches.
REACH = 4
# What a matched clause can be, and all symbols that the transducers read or write.
READINGS = ["plain", "aimed", "denied", "quoted", "threatened"]
SYMBOLS = ["other", "end", "insult", "threat", "target", "negation", "report", *READINGS]

WORD = re.compile(r"[^\W\d_]+")
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
CONTRACTION = re.compile(r"n['\u2019]t\b|['\u2019]re\b")
# Thai, kana and Chinese characters, written without spaces between words.
UNSPACED = re.compile("[\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff]{2,}")

# (state, symbol read) -> (next state, symbol written); the first state is 0.
Transducer = dict[tuple[int, str], tuple[int, str]]


def transducer(states: int, arc: Callable[[int, str], tuple[int, str]]) -> Transducer:
    return {(state, symbol): arc(state, symbol) for state in range(states) for symbol in SYMBOLS}


def within_reach(trigger: str, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols up to ``REACH`` words after ``trigger`` in its clause; the
    state counts the words left."""
    def arc(left: int, symbol: str) -> tuple[int, str]:
        after = REACH if symbol == trigger else 0 if symbol == "end" else max(left - 1, 0)
        return after, rewrite.get(symbol, symbol) if left else symbol

    return transducer(REACH + 1, arc)


def reported_speech() -> Transducer:
    """Quotes insults after a verb of speech up to the clause's end; quoted
    threats threaten no one."""
    said = {"insult": "quoted", "threat": "other"}
    return transducer(2, lambda quoting, symbol: (int(symbol == "report" or (quoting and symbol != "end")),
                                                  said.get(symbol, symbol) if quoting else symbol))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    numbers, pairs, arcs = {(0, 0): 0}, [(0, 0)], {}
    for pair in pairs:
        for symbol in SYMBOLS:
            ahead, between = first[pair[0], symbol]
            behind, written = second[pair[1], between]
            if (ahead, behind) not in numbers:
                numbers[ahead, behind] = len(numbers)
                pairs.append((ahead, behind))
            arcs[numbers[pair], symbol] = numbers[ahead, behind], written
    return arcs


GRAMMAR = [reported_speech(),
           within_reach("negation", {"insult": "denied", "threat": "other"}),
           within_reach("target", {"insult": "aimed"}),
           within_reach("threat", {"target": "threatened"}),
           transducer(1, lambda _, symbol: (0, "plain" if symbol == "insult" else symbol if symbol in READINGS else "other"))]
CLAUSE = reduce(compose, GRAMMAR)
KNOWN = {word: symbol for symbol, words in [("threat", THREATS), ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS)]
         for word in words} | dict.fromkeys(".!?;:\n", "end")


def spaced(text: str) -> str:
    """``text`` in lower case with contractions written out; scripts without
    spaces become pairs of neighbouring characters."""
    text = CONTRACTION.sub(lambda m: " not" if m[0][0] == "n" else " are", text.lower())
    return UNSPACED.sub(lambda m: f" {' '.join(map(str.__add__, m[0], m[0][1:]))} ", text)


def beginnings(word: str) -> list[str]:
    """Beginnings of ``word`` that may be an insult's stem; a short word is its own."""
    return [word[:n] for n in STEM_LETTERS if n <= len(word)] or [word]


@dataclass
class ClauseGrammar:
    """Stems of insults with their weights, and the weight of each reading."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    bias: float = -3.0
    weights: list[float] = field(default_factory=lambda: [1.5, 1.5, 0.7, 0.7, 1.5])

    def insult(self, word: str) -> float:
        """Weight of ``word`` as an insult, 0 if it is none."""
        return max(self.stems.get(stem, 0.0) for stem in beginnings(word))

    def readings(self, text: str) -> list[float]:
        """Summed weights of the document's matched clauses by reading (in the order of ``READINGS``)."""
        text = spaced(text)
        words = set(WORD.findall(text))
        weighted = {w: weight for w in words if (weight := self.insult(w))}
        sums = dict.fromkeys(READINGS, 0.0)
        if weighted or words & THREATS:
            state, symbols = 0, KNOWN | dict.fromkeys(weighted, "insult")
            for token in TOKEN.findall(text):
                state, found = CLAUSE[state, symbols.get(token, "other")]
                if found != "other":
                    sums[found] += weighted.get(token, THREAT_WEIGHT)
        return list(sums.values())

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null and empty texts get the
        score of a text without matches."""
        total = self.bias + sum(w * math.log1p(x) for w, x in zip(self.weights, self.readings(text or "")))
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, total))))


def stem_counts(sample: DataFrame) -> DataFrame:
    """How many toxic and other documents of ``sample`` hold each word
    beginning, in one word (toxic, other) and in several different ones
    (often_toxic, often_other)."""

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, target in zip(batch.column("text"), batch.column("target")):
                words = set(WORD.findall(spaced(text.as_py())))
                found = Counter(stem for w in words for stem in beginnings(w))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array([target.as_py()] * len(found), pa.int32()),
                     pa.array([int(count > 1) for count in found.values()], pa.int32())],
                    names=["stem", "target", "often"])

    return sample.mapInArrow(stems, "stem string, target int, often int").groupBy("stem").agg(
        F.sum("target").alias("toxic"), F.sum(1 - F.col("target")).alias("other"),
        F.sum(F.col("often") * F.col("target")).alias("often_toxic"),
        F.sum(F.col("often") * (1 - F.col("target"))).alias("often_other"))


def log_ratio(held_toxic: Column, held_other: Column, toxic: int, other: int) -> Column:
    """Log of how much more often toxic documents have something than others."""
    return F.log(((held_toxic + 0.5) / (toxic + 1)) / ((held_other + 0.5) / (other + 1)))


def evidence(held_toxic: Column, held_other: Column, toxic: int, other: int) -> Column:
    """Log-likelihood ratio of something marking toxic documents, 0 if it
    does not do so ``MIN_RATIO`` times as often."""
    n, share = held_toxic + held_other, toxic / (toxic + other)
    marks = (held_toxic > 0) & (log_ratio(held_toxic, held_other, toxic, other) >= math.log(MIN_RATIO))
    return F.when(marks, held_toxic * F.log(held_toxic / n / share) + F.when(
        held_other > 0, held_other * F.log(held_other / n / (1 - share))).otherwise(0.0)).otherwise(0.0)


def learned_stems(sample: DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their log odds.

    A beginning counts if its log-likelihood ratio exceeds what the best of all
    beginnings would reach by chance.  Some mark a document only if several
    words have them, as clean texts hold one by accident; they need half the
    usual ratio in single use, which then weighs less.  Of beginnings that extend each other the one with more
    evidence stays, the longer one on a tie.
    """
    once, often = (F.col("toxic"), F.col("other")), (F.col("often_toxic"), F.col("often_other"))
    # A labelled text has some thousands of beginnings; chance allows for that many per document.
    least = math.log(1000.0 * (toxic + other))
    found = (stem_counts(sample).select(
        "stem", log_ratio(*once, toxic, other).alias("weight"),
        evidence(*once, toxic, other).alias("alone"), evidence(*often, toxic, other).alias("together"))
        .withColumn("evidence", F.greatest("alone", "together"))
        .filter((F.col("weight") >= math.log(MIN_RATIO / 2)) & (F.col("evidence") > least))
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(MAX_STEMS).collect())
    varied = varied_stems(sample, {row.stem: row.weight for row in found}, least)
    chosen: dict[str, float] = {}
    for row in found:
        if varied.get((row.stem, row.alone <= least)) and not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen[row.stem] = row.weight
    return chosen


def varied_stems(sample: DataFrame, stems: dict[str, float], least: float) -> dict[tuple[str, bool], bool]:
    """Which of at most ``MAX_STEMS`` stems toxic documents use in enough
    different places: by (stem, False) after different words, by (stem, True)
    in different words as well.  Copies of one toxic text repeat all of its
    words, but the same ones and each after the same word."""
    lexicon = ClauseGrammar(stems)

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column("text"):
                words = WORD.findall(spaced(text.as_py()))
                known = {w: [stem for stem in beginnings(w) if stem in stems] for w in set(words) if lexicon.insult(w)}
                found.update((stem, before, w) for before, w in zip(["", *words], words) if w in known for stem in known[w])
            yield pa.RecordBatch.from_arrays([pa.array([use[k] for use in found], pa.string()) for k in range(3)],
                                             names=["stem", "before", "word"])

    counts = (sample.filter("target = 1").mapInArrow(uses, "stem string, before string, word string")
              .groupBy("stem").agg(F.count_distinct("before").alias("places"), F.count_distinct("word").alias("words")))
    enough = least / math.log(MIN_RATIO)
    return {(row.stem, several): row.places >= enough and (row.words >= enough or not several)
            for row in counts.collect() for several in (False, True)}


def logistic_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the first weight is the bias."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [ridge] * (x.shape[1] - 1))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_grammar(sample: DataFrame) -> ClauseGrammar:
    """Grammar fitted to ``sample`` (text, target 0 or 1).

    Without both kinds of documents the built-in insults and weights are used.
    """
    counted = sample.agg(F.coalesce(F.sum("target"), F.lit(0)), F.count(F.lit(1))).first()
    toxic, other = int(counted[0]), int(counted[1] - counted[0])
    if not toxic or not other:
        return ClauseGrammar()
    stems = dict.fromkeys(INSULTS, 3.0) | learned_stems(sample, toxic, other)
    grammar = ClauseGrammar(stems)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [grammar.readings(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("target"), pa.array(sums, pa.list_(pa.float64()))],
                                             names=["target", "sums"])

    rows = sample.mapInArrow(measure, "target int, sums array<double>").collect()
    x = np.log1p(np.array([row.sums for row in rows]))
    bias, *weights = logistic_weights(x, np.array([row.target for row in rows], dtype=float)).tolist()
    # A matched clause never makes a text less toxic.  Readings that the sample
    # lacks weigh as much as a plain insult, or half of it if denied or quoted.
    unseen = [weights[0] * part for part in (1.0, 1.0, 0.5, 0.5, 1.0)]
    return ClauseGrammar(stems, bias, [max(0.0, w if seen else u) for w, u, seen in zip(weights, unseen, x.any(axis=0))])


def toxicity_score(grammar: ClauseGrammar, text: Column) -> Column:
    """Score of each whole text between 0 and 1."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
