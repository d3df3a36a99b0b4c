"""Personal data against plain pattern searches.  All addresses, numbers and
texts are made up for these tests."""

import hashlib
import os
import random
import re

import numpy as np

from zoneflow.llm import jobs, personal_data
from zoneflow.llm.personal_data import KINDS, find_personal_data, fit_classifier, reliabilities

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def plain_spans(text):
    """Strict spans by the plainest patterns and checks."""
    text = text or ""
    found = [("email", m) for m in re.finditer(EMAIL, text)]
    found += [("ip", m) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", m) for m in re.finditer(CARD, text) if 13 <= sum(c.isdigit() for c in m[0]) <= 19 and luhn(m[0])]
    found += [("phone", m) for m in re.finditer(PHONE, text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, *m.span()) for kind, m in found]


def strict(row):
    return [(s.kind, s.start, s.end) for s in row.spans if s.strict]


def random_texts(count, seed):
    rng = random.Random(seed)
    parts = ["a", "B.c", "x_y", "@", "@", ".", ".com", "-", "+", "+1", "(", ")", " ", " ", "4", "12", "255", "256", "007", "0000000",
             "4111111111111111", "5500 0000 0000 0004", "1.2.3.4", "é", "\U0001f600", "٣", "\n", "%", "me@x.org", "+1 (212) 555-0100"]
    return ["".join(rng.choices(parts, k=rng.choice([3, 10, 40]))) for _ in range(count)]


def test_strict_spans_equal_plain_patterns(documents):
    texts = random_texts(4_000, 1)
    found = {r.doc_id: strict(r) for r in find_personal_data(documents(texts), "doc_id").collect()}
    assert found == {k: plain_spans(t) for k, t in enumerate(texts, 1)}
    assert {kind for spans in found.values() for kind, *_ in spans} == set(personal_data.STRICT)


def test_odd_documents_keep_their_rows(odd_documents, documents):
    rows = odd_documents.collect()
    found = find_personal_data(odd_documents, "doc_id").collect()
    assert sorted(((r.doc_id, strict(r)) for r in found), key=str) == sorted(((r.doc_id, plain_spans(r.text)) for r in rows), key=str)
    assert find_personal_data(odd_documents.limit(0), "doc_id").collect() == []
    long = ["7" * 300_000, "a" * 300_000 + "@", "1.." * 200_000, "+1" * 200_000, "a@b" * 100_000]
    assert all(not r.spans for r in find_personal_data(documents(long), "doc_id").collect())


def test_loose_forms_are_added_where_labelers_agree(documents):
    plain = [f"please mail user{k}@host{k}.com or call +1 (212) 555-01{k:02}" for k in range(60)]
    noise = [f"order {k} build 9{k:02}1234567890{k:02} version 300.{k}.1.2" for k in range(60)]
    loose = ["write to jane.doe (at) example (dot) org today", "call me: (212) 555-0100", "IBAN DE89 3704 0044 0532 0130 00",
             "account DE88 3704 0044 0532 0130 00", "part 212-555-0100x"]
    found = {r.doc_id: r.spans for r in find_personal_data(documents([*plain, *noise, *loose]), "doc_id").collect()}
    assert all([s.kind for s in found[k]] == ["email", "phone"] for k in range(1, 61))
    assert not any(found[k] for k in range(61, 121) if not plain_spans(noise[k - 61]))
    texts = [[loose[k][s.start:s.end] for s in found[121 + k]] for k in range(len(loose))]
    assert texts == [["jane.doe (at) example (dot) org"], ["(212) 555-0100"], ["DE89 3704 0044 0532 0130 00"], [], []]


def test_reliabilities_are_recovered_from_votes_alone():
    """Labelers that are right in 95, 80, 80 and 50 of 100 cases."""
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.4
    right = rng.random((20_000, 4)) < [0.95, 0.8, 0.8, 0.5]
    votes, counts = np.unique(np.where(right == truth[:, None], 2, 0), axis=0, return_counts=True)
    found = reliabilities(votes, np.zeros(len(votes), int), counts.astype(float))
    chance = np.array([0.95, 0.8, 0.8, 0.5])
    yes = 0.4 * np.where(votes == 2, chance, 1 - chance).prod(axis=1)
    no = 0.6 * np.where(votes == 0, chance, 1 - chance).prod(axis=1)
    assert np.abs(found - yes / (yes + no)).max() < 0.05


def test_classifier_follows_its_targets():
    looks = np.array([[kind, 0, 0, free, 1, 1] for kind in range(len(KINDS)) for free in (0, 1)])
    truth = looks[:, 3] * 0.9 + 0.05
    weights = fit_classifier(looks, truth, np.full(len(looks), 1_000.0))
    found = 1 / (1 + np.exp(-sum(w[column] for w, column in zip(weights, looks.T))))
    assert np.abs(found - truth).max() < 0.02


def test_digest_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in jobs.document_personal_data(spark, folder).collect():
        spans = plain_spans(texts[row.doc_id])
        joined = ",".join(":".join(map(str, s)) for s in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in personal_data.STRICT]
        assert set(joined.split(",")) <= set(row.spans.split(","))
