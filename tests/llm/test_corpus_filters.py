"""Secret scans, toxicity, quality and the corpus pipeline."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zoneflow.llm import jobs, quality, secrets, toxicity

# All credentials here are made up for these tests.
KEY_ID = "AKIA" + "Q7ZX2M9RT4LK8VB1"
MIXED = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dF3"
SHARED = "0123456789abcdef01234567"


def plain_spans(text):
    """Base kinds by Python's own engine: (start, kind, end)."""
    text = text or ""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


TEXTS = [f'\U0001f600 PassWord = "hunter2x" and {KEY_ID}', f"id {SHARED}", f"see {SHARED}", f"also {SHARED}", f"key {SHARED}",
         f"token:{MIXED} then {MIXED}", "secret: abc", "api_key='xxxxxxxx'", f"{MIXED} alone", None, "", "nothing here",
         "passwordpassword::=abcdef token==abcdef", f"{SHARED}{KEY_ID}{SHARED}" * 3, "toKen=abcdefg"]


def test_base_spans_equal_pythons_regular_expressions(documents, odd_documents):
    for rows in (documents(TEXTS), odd_documents):
        found = secrets.find_secrets(rows, "doc_id", "source", "doc_id").collect()
        spans = Counter((r.doc_id, *((s.start, s.order, s.end) for s in r.spans if s.kind != "bare")) for r in found)
        assert spans == Counter((r.doc_id, *plain_spans(r.text)) for r in rows.collect())


def test_values_with_many_owners_are_examples(documents):
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(documents(TEXTS), "source", "doc_id").collect()}
    assert clean[1] == f"\U0001f600 {secrets.REPLACEMENT}\" and {secrets.REPLACEMENT}"
    assert clean[2] == TEXTS[1] and clean[8] == TEXTS[7]
    assert MIXED not in clean[6] + clean[9]
    assert clean[10] is None and clean[11] == "" and clean[12] == TEXTS[11]


def test_values_in_many_repositories_of_one_owner_are_examples(spark):
    rows = [(k, f"id {SHARED if k < 20 else KEY_ID}", "one") for k in range(39)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string"), "doc_id", "source", "doc_id")
    assert {r.doc_id for r in found.collect() if r.spans[0].live} == set(range(20, 39))


def test_redaction_keeps_rows_and_columns(documents, odd_documents):
    for rows in (documents(TEXTS), odd_documents, odd_documents.limit(0)):
        clean = secrets.redact_secrets(rows, "source", "doc_id")
        assert clean.columns == rows.columns
        others = [c for c in rows.columns if c != "text"]
        assert clean.select(others).exceptAll(rows.select(others)).count() == 0
        assert clean.count() == rows.count()


def test_how_an_insult_is_meant_matters():
    grammar = toxicity.ClauseGrammar()
    assert grammar.score("you are an idiot") > grammar.score("you are not an idiot")
    assert grammar.score("you are an idiot") > grammar.score("the paper said you are an idiot")
    assert grammar.score("i will kill you") > grammar.score("i will not kill you") == grammar.score(None) == grammar.score("")


def test_contractions_deny_and_short_or_unspaced_insults_match():
    """Made-up clauses and insults."""
    grammar = toxicity.ClauseGrammar({"idiot": 3.0, "git": 3.0, "笨蛋": 3.0})
    for plain, denied in (("he is an idiot", "he isn't an idiot"), ("i will shoot you", "i don\u2019t want to shoot you")):
        assert grammar.score(plain) > grammar.score(denied)
    assert min(map(grammar.score, ("you git", "他真是个笨蛋啊"))) > grammar.score("digit 蛋笨") == grammar.score("")


def meaning(symbols, place):
    """What the symbol at ``place`` amounts to, by looking back over its clause."""
    ends = [k for k in range(place) if symbols[k] == "end"]
    clause = symbols[ends[-1] + 1 if ends else 0:place]

    def near(symbol, back):
        return symbol in back[-toxicity.REACH:]

    if symbols[place] == "insult":
        return ("quoted" if "report" in clause else "denied" if near("negation", clause)
                else "aimed" if near("target", clause) else "plain")
    if symbols[place] == "target":
        for k in range(max(0, len(clause) - toxicity.REACH), len(clause)):
            if clause[k] == "threat" and "report" not in clause[:k] and not near("negation", clause[:k]):
                return "threatened"
    return "other"


def test_composed_transducer_reads_clauses_as_defined():
    draw = random.Random(5)
    for _ in range(3000):
        symbols = draw.choices(toxicity.SYMBOLS[:7], weights=[6, 1, 2, 2, 2, 1, 1], k=draw.randint(1, 14))
        one_by_one = symbols
        for step in toxicity.GRAMMAR:
            state, written = 0, []
            for symbol in one_by_one:
                state, out = step[state, symbol]
                written.append(out)
            one_by_one = written
        state, composed = 0, []
        for symbol in symbols:
            state, out = toxicity.CLAUSE[state, symbol]
            composed.append(out)
        assert composed == one_by_one == [meaning(symbols, k) for k in range(len(symbols))]


@pytest.mark.parametrize("job, target, least", [(jobs.document_toxicity, "toxic", 0.9), (jobs.document_quality, "quality", 0.8)])
def test_held_out_labels_are_predicted(spark, sf1, job, target, least):
    labels = spark.read.parquet(f"{sf1}/labels.parquet").filter(F.col(target).isNotNull())
    found = job(spark, sf1)
    assert found.count() == spark.read.parquet(f"{sf1}/documents.parquet").count()
    assert found.filter("score is null or score < 0 or score > 1").isEmpty()
    judged = found.filter("held_out").join(labels, "doc_id").select(F.col(target).alias("y"), "predicted").collect()
    rates = [[r.predicted == r.y for r in judged if r.y == y] for y in (0, 1)]
    assert all(rates) and sum(sum(r) / len(r) for r in rates) / 2 >= least


def test_classifiers_without_usable_labels(odd_documents):
    sample = odd_documents.select("text", F.lit(1).alias("target")).filter("text is not null")
    assert quality.fit_quality(sample) is None
    scored = odd_documents.select(quality.quality_score(None, F.col("text")).alias("q"),
                                  toxicity.toxicity_score(toxicity.fit_grammar(sample), F.col("text")).alias("t")).collect()
    assert {r.q for r in scored} == {0.5} and all(0 <= r.t < toxicity.REJECT_SCORE for r in scored)


def test_pipeline_stages_take_odd_and_empty_tables(spark, sf001, odd_documents):
    for docs in (odd_documents, odd_documents.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf001)
            assert kept.columns == docs.columns, name
            assert kept.count() <= docs.count()
        assert corpus_pipeline.pack(spark, docs, sf001).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_packs_clean_documents(spark, sf001):
    pieces = corpus_pipeline.run(spark, sf001)
    documents, kept = spark.read.parquet(f"{sf001}/documents.parquet"), pieces.select("doc_id").distinct()
    assert 0.3 * documents.count() < kept.count() < documents.count()
    toxic = jobs.document_toxicity(spark, sf001).filter("predicted = 1")
    assert kept.join(toxic, "doc_id").isEmpty()


def test_copies_with_short_and_blank_lines_are_dropped(spark, documents):
    text = "A line that is long enough to be compared.\nYes.\n\t\n\u3000\n"
    kept = corpus_pipeline.drop_repeated_lines(spark, documents([text, text, "", "\t"]), "")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: text, 3: "", 4: "\t"}
