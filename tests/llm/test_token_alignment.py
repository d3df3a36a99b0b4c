"""Token alignment against whole texts taken apart byte by byte."""

import hashlib
import os
import random
from bisect import bisect
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from zoneflow.llm import jobs
from zoneflow.llm.token_alignment import Aligner, align_documents, byte_of_letter


@pytest.fixture(scope="module")
def paths():
    return jobs.tokenizer_path(jobs.BYTE_TOKENIZER), jobs.tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def plain(paths):
    """Aligns whole texts by the ends of their tokens' bytes, and nothing else."""
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = byte_of_letter()

    def align(texts):
        links = []
        for text in texts:
            ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
            ids_b = b.encode(text, return_type=int) if text else []
            bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
            bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                       for i in ids_b for p in [b.id_to_piece(i)]]
            if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                links.append(([], [], [], ""))
                continue
            ends_a, ends_b = ([*accumulate(map(len, tokens))] for tokens in (bytes_a, bytes_b))
            cuts = sorted(set(ends_a) & set(ends_b))
            places = [(bisect(ends_a, c), bisect(ends_b, c)) for c in cuts]
            groups = [",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m]))
                      for (i, j), (k, m) in zip([(0, 0), *places], places)]
            pairs = [(ids_a[k - 1], ids_b[m - 1]) for k, m in places]
            links.append((ids_a, ids_b, pairs, ";".join(groups)))
        counts = Counter(p for _, _, pairs, _ in links for p in pairs)
        best = {}
        for (_, id_b), n in counts.items():
            best[id_b] = max(n, best.get(id_b, 0))
        return [(len(ids_a), len(ids_b), len(pairs), sum(counts[p] == best[p[1]] for p in pairs),
                 sum(counts[p] for p in pairs), groups) for ids_a, ids_b, pairs, groups in links]

    return align


def random_texts(count, seed):
    """Strings that mix scripts, blanks of all kinds, marks and special tokens."""
    rng = random.Random(seed)
    parts = ["the", "it's", "don't", "naïve", "Straße", "日本語", "\U0001f600", "\U0001f468‍\U0001f469", "é", "é", "▁", "<0x41>",
             "<|endoftext|>", "</s>", "1234", "x=1;", "...", "'s", " ", "　", " ", "\x1c", "\x85", "\x00", "\U0001d54f", "ꙮ",
             " ", " ", " ", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", " \n", "\n "]
    return ["".join(rng.choices(parts, k=rng.choice([1, 2, 5, 20, 60]))) for _ in range(count)]


@pytest.mark.parametrize("block_chars", [1, 2_000, 12_000_000])
def test_alignment_equals_brute_force_for_any_block_size(documents, paths, plain, block_chars):
    texts = random_texts(1_500, block_chars)
    found = align_documents(documents(texts), "doc_id", *paths, block_chars=block_chars).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
    assert got == dict(enumerate(plain(texts), 1))
    assert sum(n > 0 for n, *_ in got.values()) > 500


def test_odd_documents_keep_their_rows(odd_documents, paths, plain):
    rows = odd_documents.collect()
    found = align_documents(odd_documents, "doc_id", *paths).collect()
    expected = [(r.doc_id, *p) for r, p in zip(rows, plain([r.text or "" for r in rows]))]
    assert sorted(((r.doc_id, r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in found), key=str) == sorted(
        expected, key=str)
    assert align_documents(odd_documents.limit(0), "doc_id", *paths).collect() == []


def test_digest_columns(spark, plain):
    """The query's digests come from the groups of the whole table."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    found = {r.doc_id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups_sha256)
             for r in jobs.aligned_tokens(spark, folder).collect()}
    assert found == {r.doc_id: (*p[:5], p[5] and hashlib.sha256(p[5].encode()).hexdigest())
                     for r, p in zip(rows, plain([r.text or "" for r in rows]))}


def test_words_are_tokenized_by_the_line(paths, monkeypatch):
    """Few parts reach the library, and a word that it changes costs only its own line a second look."""
    tool, sizes = Aligner(*paths), []
    words = [*(f"word{k}" for k in range(1_000)), "end\n"]
    words[450] = "▁"
    alone = [tool.align([w]) for w in words]

    class Counting:
        def encode(self, parts, **options):
            sizes.append(len(parts))
            return model.encode(parts, **options)

    model = tool.b
    monkeypatch.setattr(tool, "b", Counting())
    together = tool.align(words)
    assert sum(sizes) < 120
    assert together.unequal.tolist() == [a.unequal[0] for a in alone] and together.unequal.sum() == 1
    assert together.groups.tolist() == [a.groups[0] for a in alone]
    assert together.links.tolist() == [link for a in alone for link in a.links]
