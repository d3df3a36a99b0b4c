"""Cases that are rare in real tables.  All rows are made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from zoneflow.llm import secrets
from zoneflow.llm.jobs import tokenizer_path
from zoneflow.llm.quality import isotonic
from zoneflow.llm.tokenization import text_encoder


def test_ids_of_any_letters_equal_the_library():
    """Capitals whose lower-case form lies elsewhere among them."""
    library, rng = Tokenizer.from_file(tokenizer_path()), random.Random(5)
    letters = [chr(c) for c in range(0x41, 0x600) if chr(c).isalpha()]
    texts = ["Əli", "Ɗan", *letters, *("".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(5_000))]
    encoder = text_encoder(tokenizer_path())
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == found.ids, text


def test_null_owners_count_as_none(spark):
    found = spark.createDataFrame([("d", "a", 1), ("d", "b", 2), ("d", None, 3), ("e", None, 4)],
                                  "digest string, owner string, repository bigint")
    assert {r.digest: (r.owners, r.repositories) for r in secrets.owner_counts(found).collect()} == {"d": (2, 3), "e": (0, 1)}


def test_calibration_never_falls():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40, 400):
        for _ in range(50):
            scores = rng.random(size)
            edges, values = isotonic(scores, (rng.random(size) < scores).astype(float))
            assert (np.diff(edges) >= 0).all() and (np.diff(values) >= 0).all() and 0 < values.min() <= values.max() < 1


def test_line_stage_keeps_a_column_of_any_name(spark, documents):
    docs = documents(["a line that repeats somewhere\nown text of the first", "a line that repeats somewhere\nother words"])
    docs = docs.withColumn("repeats", F.lit("mine"))
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert [r.repeats for r in kept] == ["mine", "mine"] and sorted(len(r.text.split("\n")) for r in kept) == [1, 2]
