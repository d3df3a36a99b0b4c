"""Token counts, packing and sampled segmentations against the tokenizer libraries."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.llm import packing, piece_sampling, token_counts
from zoneflow.llm.jobs import PIECE_MODEL, tokenizer_path
from zoneflow.session import fresh_shared_dir

END = 2


@pytest.fixture(scope="module")
def library_ids():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path())
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library_and_come_from_the_cache_next_time(spark, odd_documents, library_ids):
    cache = fresh_shared_dir(spark, "counts")
    wanted = Counter((r.doc_id, len((r.text or "").encode()), len(library_ids(r.text))) for r in odd_documents.collect())
    for _ in range(2):
        found = token_counts.count_tokens(odd_documents, "doc_id", tokenizer_path(), cache)
        assert Counter(map(tuple, found.collect())) == wanted
    stored = spark.read.option("recursiveFileLookup", True).parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()


def test_counts_of_a_piece_model(spark, documents):
    import sentencepiece

    texts = ["plain words", "", "a  b\n\nc ", "中文 <s> text"]
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    found = token_counts.count_tokens(documents(texts), "doc_id", tokenizer_path(PIECE_MODEL), fresh_shared_dir(spark, "counts"))
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {k: len(library.encode(t)) for k, t in enumerate(texts, 1)}


def check_packed(pieces, limits):
    """Sequences are gapless and within their limits; returns them by id."""
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert sum(p.length for p in parts) <= limits.tokens
        assert len(parts) <= limits.segments
        assert sum(p.loss_tokens for p in parts) <= limits.loss_tokens
    return sequences


def test_packed_pieces_give_every_document_back(odd_documents, library_ids):
    rows = odd_documents.dropDuplicates(["doc_id"])
    pieces = packing.pack_examples(rows.coalesce(2), "doc_id", packing.document_tokens(tokenizer_path(), END)).collect()
    sequences = check_packed(pieces, packing.Limits())
    by_document = defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append(p)
    for row in rows.collect():
        parts, ids = sorted(by_document[row.doc_id], key=lambda p: p.start), [*library_ids(row.text), END]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert {p.example_tokens for p in parts} == {len(ids)}
    lengths = [sum(p.length for p in parts) for parts in sequences.values()]
    assert all(n == 4096 or n & (n - 1) == 0 for n in lengths)


def test_packing_holds_all_three_limits(spark):
    rows = [(k, "answer " * (1 + k * 7 % 40), "question " * (k * 5 % 30)) for k in range(300)]
    limits = packing.Limits(tokens=64, segments=3, loss_tokens=40)
    examples = spark.createDataFrame(rows, "k int, text string, prompt string")
    pieces = packing.pack_examples(examples, "k", packing.document_tokens(tokenizer_path(), END), limits, prompt="prompt").collect()
    check_packed(pieces, limits)
    wanted = Counter()
    for p in pieces:
        wanted[p.k] += p.length - p.example_tokens * (p.start == 0)
    assert len(wanted) == 300 and not any(wanted.values())


def test_packing_rejects_limits_that_hold_nothing(odd_documents):
    with pytest.raises(ValueError, match="limit"):
        packing.pack_examples(odd_documents, "doc_id", None, packing.Limits(tokens=0))


def test_sampled_pieces_decode_to_the_same_text_and_repeat_by_key(odd_documents):
    model = tokenizer_path(PIECE_MODEL)
    assert os.path.exists(model)
    rows = piece_sampling.sample_documents(odd_documents, "doc_id", model)
    first = rows.withColumn("back", piece_sampling.decoded_pieces(F.col("pieces"), model)).collect()
    assert Counter((r.doc_id, r.back) for r in first) == Counter((r.doc_id, r.text) for r in odd_documents.collect())
    assert all(r.lossless for r in first)
    again = piece_sampling.sample_documents(odd_documents.repartition(5, "text"), "doc_id", model).collect()
    assert Counter((r.doc_id, str(r.pieces)) for r in again) == Counter((r.doc_id, str(r.pieces)) for r in first)


def test_samples_follow_the_weights_of_whole_paths(spark):
    """Shares of each segmentation of one word over many keys, against all
    paths weighed one by one."""
    model, word, rows = tokenizer_path(PIECE_MODEL), "the", 20_000
    lattice = piece_sampling.piece_lattice(model)
    logs = {int(k): w for _, ids, ws in lattice.tables.values() for k, w in zip(ids, ws)}
    by_text = {lattice.spelling[k].decode(): k for k in logs}

    def paths(rest):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            if (k := by_text.get(rest[:n])) is not None:
                yield from (((k, *more), logs[k] + w) for more, w in paths(rest[n:]))

    weights = {p: np.exp(w) for p, w in paths(" " + word)}
    found = Counter(tuple(r.pieces) for r in piece_sampling.sample_documents(
        spark.range(rows).withColumn("text", F.lit(word)), "id", model).collect())
    assert set(found) <= set(weights)
    for path, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(found[path] / rows - share) < 5 * (share / rows) ** 0.5 + 1e-3


def test_segmentations_that_lose_bytes_are_named():
    """A lattice whose spelling of one piece is damaged for the test."""
    lattice = piece_sampling.PieceLattice(tokenizer_path(PIECE_MODEL))
    texts, seeds = ["the", None, "", "x the", "cat"], np.arange(5, dtype=np.uint64)
    ids, sizes, lossless = piece_sampling.segmented(lattice, texts, seeds)
    assert lossless.all() and sizes[1] == sizes[2] == 0
    lattice.spelling[ids[-1]] = b"?"
    assert piece_sampling.segmented(lattice, texts, seeds)[2].tolist()[-1] is False
