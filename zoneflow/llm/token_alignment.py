"""Alignment of two tokenizers' tokens over a corpus.

Where a byte-level tokenizer and a SentencePiece model both end a token, the
text falls into groups of tokens that say the same thing.  The two tokens that
end a group are *linked*; how often a pair is linked in the whole corpus tells
which tokens stand for each other, for example to carry embeddings over from
one vocabulary to another.

A token ends where its decoded bytes and those before it end, also inside a
character that several tokens share.

Words repeat far more often than texts do.  A task therefore aligns the
distinct words of a block of documents and sends only their distinct pairs to
be counted over the corpus.  The libraries take many words as one line, because
a call for a word costs more than its tokens do.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import materialize

# Characters of the documents that are aligned, stored and joined as one row.
BLOCK_CHARS = 12_000_000
WORDS_AT_ONCE = 20_000
WORDS_IN_LINE = 100
BLANK = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Blanks after white space, at either end or in a row do not simply part words.
ODD_BLANKS = re.compile(r"\s | $|^ ")
WORD_START = re.compile(r"(?<=\S)(?= +[^ ])")


class AlignedWords(NamedTuple):
    """Alignment of some words: per word the text of its groups, its tokens and
    its links, then all links as ``a << 32 | b``.  ``unequal`` words have none,
    because a tokenizer changes their bytes."""

    groups: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    unequal: np.ndarray
    links: np.ndarray


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies spell printable Latin-1 bytes as themselves and
    the others as letters from U+0100 upwards, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokens(NamedTuple):
    """Tokens of one tokenizer in the order of the text: ids, and the byte at which each ends."""

    ids: np.ndarray
    ends: np.ndarray

    def with_more(self, more: Tokens) -> Tokens:
        """These tokens and those of other parts of the text."""
        ids, ends = (np.concatenate(pair) for pair in zip(self, more))
        order = np.argsort(ends, kind="stable")
        return Tokens(ids[order], ends[order])


class Aligner:
    """Aligns words of a byte-level tokenizer file and a SentencePiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        letters, vocabulary = byte_of_letter(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(BYTE_PIECE.fullmatch(p)[1], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))
        # How ids are written within a side of a group, at its end and at a word's end.
        self.a_text = [np.array([f"{i}{end}".encode() for i in range(len(self.a_bytes))]) for end in ",|"]
        self.b_text = [np.array([f"{i}{end}".encode() for i in range(len(self.b_bytes))]) for end in ",;\n"]
        rules = json.loads(self.a.to_str())
        splits = rules["pre_tokenizer"] or {}
        self.by_word = (rules["normalizer"] is None and splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
                        and not any(BLANK in p.lstrip(BLANK) for p in pieces))

    def words(self, text: str | None) -> list[str]:
        """Parts of ``text`` that both tokenizers treat on their own, each
        without the blank before it."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if ODD_BLANKS.search(text):
            return [part[1:] for part in WORD_START.split(" " + text)]
        return text.split(" ")

    def align(self, words: list[str]) -> AlignedWords:
        """Alignment of each word, a blank put before it."""
        parts = [self._align(words[k:k + WORDS_AT_ONCE]) for k in range(0, max(len(words), 1), WORDS_AT_ONCE)]
        return AlignedWords(*map(np.concatenate, zip(*parts)))

    def _line_starts(self, words: list[str]) -> np.ndarray:
        """First words of the lines to tokenize.  Words with white space at an
        end have a line of their own, as it could join the blank between words."""
        if not self.by_word:
            return np.arange(len(words))
        alone = np.array([not w or w[0].isspace() or w[-1].isspace() for w in words], bool)
        starts = alone | (np.arange(len(words)) % WORDS_IN_LINE == 0)
        starts[1:] |= alone[:-1]
        return np.flatnonzero(starts)

    def _spelled(self, parts: list[str], starts: np.ndarray, ends: np.ndarray) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of the parts of a text that lie at the given bytes, a blank put
        before each, and which parts have none because a tokenizer changes their bytes."""
        spaced = [" " + part for part in parts]
        text, at = "".join(spaced).encode(), np.concatenate(([0], np.cumsum(ends - starts)))
        found_a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        placed, unequal = [], np.zeros(len(parts), bool)
        for found, vocabulary, sizes in ((found_a, self.a_bytes, self.a_sizes),
                                         (self.b.encode(parts, num_threads=1), self.b_bytes, self.b_sizes)):
            ids = np.fromiter(chain.from_iterable(found), np.int64)
            part = np.repeat(np.arange(len(parts)), np.array([len(f) for f in found], np.int64))
            decoded = np.concatenate(([0], np.cumsum(sizes[ids])))
            # Where each part's decoded bytes start, and the end of the last.
            own = decoded[np.searchsorted(part, np.arange(len(parts) + 1))]
            unequal |= self._unequal(text, at, b"".join([vocabulary[i] for i in ids.tolist()]), own)
            placed.append((ids, part, decoded[1:] + (starts - own[:-1])[part]))
        a, b = (Tokens(ids[~unequal[part]], to[~unequal[part]]) for ids, part, to in placed)
        return a, b, unequal

    def _align(self, words: list[str]) -> AlignedWords:
        word_at = np.concatenate(([0], np.cumsum([len(w.encode()) + 1 for w in words], dtype=np.int64)))
        starts = self._line_starts(words)
        ends = np.append(starts[1:], len(words))[:len(starts)]
        lines = [" ".join(words[start:end]) for start, end in zip(starts.tolist(), ends.tolist())]
        a, b, unequal = self._spelled(lines, word_at[starts], word_at[ends])
        unequal = np.repeat(unequal, ends - starts)
        if unequal.any():
            # Only some words of such a line are to blame.
            again = np.flatnonzero(unequal)
            more_a, more_b, unequal[again] = self._spelled([words[k] for k in again], word_at[again], word_at[again + 1])
            a, b = a.with_more(more_a), b.with_more(more_b)
        cuts, last_a, last_b = np.intersect1d(a.ends, b.ends, assume_unique=True, return_indices=True)
        n_a, n_b, n_links = (np.bincount(np.searchsorted(word_at[1:], to), minlength=len(words))
                             for to in (a.ends, b.ends, cuts))
        groups = np.full(len(words), "", object)
        groups[n_links > 0] = self._texts(a, b, last_a, last_b, np.isin(cuts, word_at[1:]))
        return AlignedWords(groups, n_a, n_b, n_links, unequal, a.ids[last_a] << 32 | b.ids[last_b])

    @staticmethod
    def _unequal(text: bytes, at: np.ndarray, decoded: bytes, own: np.ndarray) -> np.ndarray:
        """Which parts of ``text``, starting at bytes ``at``, differ from their
        tokens' bytes, starting at ``own``.  The text is compared as a whole first."""
        if decoded == text and np.array_equal(own, at):
            return np.zeros(len(at) - 1, bool)
        at, own = at.tolist(), own.tolist()
        return np.array([text[at[k]:at[k + 1]] != decoded[own[k]:own[k + 1]] for k in range(len(at) - 1)], bool)

    def _texts(self, a: Tokens, b: Tokens, last_a: np.ndarray, last_b: np.ndarray, word_ends: np.ndarray) -> list[str]:
        """Groups as text, one per word.  ``last_a`` and ``last_b`` are the
        tokens that end the groups."""
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        kind_a, kind_b = np.zeros(len(a.ids), int), np.zeros(len(b.ids), int)
        kind_a[last_a], kind_b[last_b] = 1, 1 + word_ends
        written = np.empty(len(a.ids) + len(b.ids), np.result_type(*self.a_text, *self.b_text))
        written[np.arange(len(a.ids)) + np.repeat(last_b + 1 - n_b, n_a)] = np.choose(kind_a, [t[a.ids] for t in self.a_text])
        written[np.arange(len(b.ids)) + np.repeat(last_a + 1, n_b)] = np.choose(kind_b, [t[b.ids] for t in self.b_text])
        return written.tobytes().replace(b"\0", b"").decode().split("\n")[:-1]


@lru_cache(maxsize=2)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of two vocabulary files, loaded once per worker."""
    return Aligner(byte_path, piece_path)


class Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


def packed(columns: dict[str, pa.Array]) -> bytes:
    """Arrays of any lengths as compressed bytes."""
    row = pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays([0, len(values)], values)
                                      for name, values in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def unpacked(data: pa.Buffer) -> dict[str, pa.Array]:
    """The arrays that ``packed`` took."""
    row = pa.ipc.open_stream(data).read_next_batch()
    return {name: row[name].values for name in row.schema.names}


def aligned_block(tool: Aligner, codes: Codes, keys: pa.Array, documents: list[np.ndarray]) -> dict[str, object]:
    """One block: its documents as numbers of words with the words' alignments,
    packed, and the distinct pairs linked in it with their number."""
    found = tool.align(list(codes))
    if found.unequal.any():
        documents = [d[:0] if found.unequal[d].any() else d for d in documents]
    words = np.concatenate(documents)
    pairs, link_pairs = np.unique(found.links, return_inverse=True)
    uses = np.repeat(np.bincount(words, minlength=len(codes)), found.n_links)
    times = np.bincount(link_pairs, weights=uses, minlength=len(pairs)).astype(np.int64)
    content = packed({
        "keys": keys, "lengths": pa.array([len(d) for d in documents], pa.int32()), "words": pa.array(words, pa.int32()),
        "groups": pa.array(found.groups, pa.string()), "link_pairs": pa.array(link_pairs.astype(np.int32)),
        **{name: pa.array(getattr(found, name).astype(np.int32)) for name in ("n_a", "n_b", "n_links")}})
    return {"content": content, "pairs": pairs, "times": times}


def align_documents(documents: DataFrame, key: str, byte_path: str, piece_path: str,
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Alignment of every whole text of ``documents`` between the tokenizer file
    ``byte_path`` (A) and the SentencePiece model ``piece_path`` (B).

    Returns one row per input row: ``key``, ``groups`` (text such as
    ``a1,a2|b1;a3|b2,b3``: ids of A and B in order), ``n_a`` and ``n_b``
    (tokens), ``n_links`` (linked pairs, one per group), ``n_best`` (links whose
    pair is the most frequent one of its B id in the corpus, ties included) and
    ``count_sum`` (corpus-wide counts of the pairs, summed over links).

    Null and empty texts have no tokens, nor have texts that a tokenizer does
    not keep byte for byte; their groups are empty.  Repeated and null keys keep
    their rows.  Special tokens within a text are plain text.
    """
    rows = documents.select(F.col(key).alias("key"), "text")
    key_name = rows.schema["key"].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        codes, keys, found, chars = Codes(), [], [], 0

        def block() -> pa.RecordBatch:
            columns = aligned_block(tool, codes, pa.concat_arrays(keys), found)
            return pa.RecordBatch.from_pydict({"block": [number], **{name: [value] for name, value in columns.items()}})

        for batch in batches:
            for row, text in enumerate(batch["text"]):
                text = text.as_py()
                words = tool.words(text)
                keys.append(batch["key"][row:row + 1])
                found.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
                chars += len(text or "") + 20
                if chars >= block_chars:
                    yield block()
                    codes, keys, found, chars, number = Codes(), [], [], 0, number + 1
        if keys:
            yield block()

    blocks = materialize(rows.mapInArrow(
        align, "block bigint, content binary, pairs array<bigint>, times array<bigint>"))
    return unrolled(blocks, pair_counts(blocks), key, key_name)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each block, the corpus-wide count of each of its pairs, in order, and
    whether it is the highest of the pair's B id."""
    uses = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "use")).select(
        "block", "place", "use.pairs", "use.times")
    totals = uses.groupBy("pairs").agg(F.sum("times").alias("total"))
    b_id = F.col("pairs").bitwiseAND(0xFFFFFFFF).alias("b_id")
    # At most one row per id of B's vocabulary.
    highest = totals.groupBy(b_id).agg(F.max("total").alias("highest"))
    judged = totals.withColumn("b_id", b_id).join(F.broadcast(highest), "b_id").select(
        "pairs", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = F.array_sort(F.collect_list(F.struct("place", "total", "best")))
    return uses.join(judged, "pairs").groupBy("block").agg(counts.alias("counts")).select(
        "block", F.col("counts.total").alias("totals"), F.col("counts.best").alias("best"))


def unrolled(blocks: DataFrame, counts: DataFrame, key: str, key_name: str) -> DataFrame:
    """Documents of all blocks with their groups and counts."""

    def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        ends = np.cumsum(lengths)
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[ends] - total[ends - lengths]

    def unroll(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, totals, best in zip(batch["content"], batch["totals"], batch["best"]):
                block = unpacked(content.as_buffer())
                keys, groups = block.pop("keys"), block.pop("groups").to_pylist()
                block = {name: values.to_numpy() for name, values in block.items()}
                words, lengths, n_links, pairs = (block[name] for name in ("words", "lengths", "n_links", "link_pairs"))
                of_pair = [np.empty(0, np.int64) if v.values is None else v.values.to_numpy(zero_copy_only=False)
                           for v in (best, totals)]
                of_word = {"n_a": block["n_a"], "n_b": block["n_b"], "n_links": n_links,
                           "n_best": sums(of_pair[0][pairs], n_links), "count_sum": sums(of_pair[1][pairs], n_links)}
                columns = {name: sums(values[words], lengths) for name, values in of_word.items()}
                # Group texts are several times longer than the documents.
                ends, step = np.cumsum(lengths), max(1, len(lengths) // 8)
                for at in range(0, len(lengths), step):
                    part = slice(at, at + step)
                    texts = [";".join([groups[w] for w in words[end - length:end].tolist()])
                             for end, length in zip(ends[part], lengths[part])]
                    yield pa.RecordBatch.from_pydict({
                        key: keys[part], "groups": pa.array(texts, pa.string()),
                        **{name: values[part] for name, values in columns.items()}})

    used = blocks.select("block", "content").join(counts, "block", "left")
    return used.mapInArrow(unroll, f"`{key}` {key_name}, groups string, n_a bigint, n_b bigint, n_links bigint, "
                                   "n_best bigint, count_sum bigint")
