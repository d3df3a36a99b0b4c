"""Sampled SentencePiece segmentations, and their lossless decoding.

All ways to spell a word with pieces form a lattice.  A forward pass sums the
weights of every path to each character; a backward pass then draws pieces from
the end with exactly the probability of their paths.  Draws depend on the row's
key and the place in the text alone, so a run can be repeated anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BLANK = "▁"
# Stands for a blank before a word; no character has this code, so a literal
# BLANK in a text stays distinct from it.
BLANK_CODE = 0x110000
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Log weight of a character that no piece spells, per UTF-8 byte.
BYTE_WEIGHT = -20.0
# Characters of different words whose lattices a worker keeps: about 160 MB.
KNOWN_CHARACTERS = 3_000_000
# Characters whose words are segmented together.
BATCH_CHARACTERS = 500_000


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads consecutive numbers over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_bytes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of characters, four columns of which the first ``n`` hold."""
    c = codes.astype(np.int64)
    n = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
    out = np.zeros((len(c), 4), dtype=np.int64)
    out[:, 0] = np.choose(n - 1, [c, 0xC0 | c >> 6, 0xE0 | c >> 12, 0xF0 | c >> 18])
    for k in range(1, 4):
        out[:, k] = 0x80 | (c >> np.maximum(0, 6 * (n - 1 - k)) & 0x3F)
    return out, n


class PieceLattice:
    """Pieces of a SentencePiece model with byte fallback, ready for lookups of
    many character windows at once."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        scores = np.array([model.get_score(k) for k in range(size)])
        # Merge models number their pieces in order instead of weighing them:
        # rank r then gets the weight of the r-th word of a language, 1 / (r + 2).
        weights = -np.log(2.0 - scores) if scores.min() < -1000 else scores
        self.byte_ids = np.zeros(256, dtype=np.int64)
        self.spelling: list[bytes] = []
        by_length: dict[int, list[tuple[int, int, float]]] = {}
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = k
                self.spelling.append(bytes([value]))
                continue
            if model.is_control(k) or model.is_unknown(k):
                self.spelling.append(b"")
                continue
            self.spelling.append(piece.replace(BLANK, " ").encode())
            if BLANK in piece[1:]:
                continue  # runs of blanks are spelled blank by blank
            codes = [BLANK_CODE if c == BLANK else ord(c) for c in piece]
            by_length.setdefault(len(codes), []).append((self.hash_of(codes), k, weights[k]))
        self.tables = {}
        for length, rows in sorted(by_length.items()):
            rows.sort()
            hashes, ids, logs = zip(*rows)
            self.tables[length] = np.array(hashes, np.uint64), np.array(ids), np.array(logs)
        self.forget(KNOWN_CHARACTERS, 3 * KNOWN_CHARACTERS)

    @staticmethod
    def hash_of(codes: list[int]) -> int:
        value = 0
        for c in codes:
            value = (value * int(HASH_FACTOR) + c + 1) % (1 << 64)
        return value

    def edges(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece that fits somewhere: last character, first character,
        piece id (-1: spelled in bytes) and log weight.  ``room`` is how many
        characters each word still has from each character on."""
        at, value = np.arange(len(codes)), np.zeros(len(codes), dtype=np.uint64)
        found = []
        for length in range(1, max(self.tables) + 1):
            inside = room[at] >= length
            at, value = at[inside], value[inside]
            value = value * HASH_FACTOR + codes[at + length - 1].astype(np.uint64) + np.uint64(1)
            if length not in self.tables:
                continue
            hashes, ids, logs = self.tables[length]
            place = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            hit = hashes[place] == value
            found.append((at[hit] + length - 1, at[hit], ids[place[hit]], logs[place[hit]]))
            if length == 1:
                lost = at[~hit]
                found.append((lost, lost, np.full(len(lost), -1), BYTE_WEIGHT * utf8_bytes(codes[lost])[1]))
        return tuple(np.concatenate(part) for part in zip(*found))

    def forget(self, characters: int, edges: int) -> None:
        """Start with empty tables that hold so many characters and edges."""
        self.ends: dict[str, int] = {}
        self.n_characters = self.n_edges = 0
        self.heads = np.empty(characters, dtype=np.int32)
        self.first = np.empty(edges, dtype=np.int32)
        self.piece = np.empty(edges, dtype=np.int32)
        self.share = np.empty(edges)

    def learn(self, words: list[str]) -> None:
        """Add the lattices of ``words`` to the tables.

        ``ends`` has each word's last character.  ``heads`` has each character's
        first edge.  An edge is a piece that ends there, or a character spelled
        in bytes, as -1 less its code; ``first`` is the character before it, -1
        at a word's start, and ``share`` the running part of all paths' weight.
        """
        codes = np.frombuffer((" " + " ".join(words)).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts = np.flatnonzero(codes == 32)
        codes[starts] = BLANK_CODE
        ends = np.append(starts[1:], len(codes))
        depth = np.arange(len(codes)) - np.repeat(starts, ends - starts)
        last, first, piece, weight = self.edges(codes, np.repeat(ends, ends - starts) - np.arange(len(codes)))
        order = np.argsort(last, kind="stable")
        last, first, piece, weight = last[order], first[order], piece[order], weight[order]
        opens = depth[first] == 0

        # Forward: log weight of all paths that end with each character, for the
        # first characters of all words, then the second ones and so on.
        total, levels = np.zeros(len(codes)), depth[last]
        order = np.argsort(levels.astype(np.uint16) if depth.max() < 1 << 16 else levels, kind="stable")
        bounds = np.searchsorted(levels[order], np.arange(depth.max() + 2))
        for low, high in zip(bounds, bounds[1:]):
            edge = order[low:high]
            end = last[edge]
            paths = weight[edge] + np.where(opens[edge], 0.0, total[first[edge] - 1])
            weight[edge] = paths
            groups = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
            top = np.maximum.reduceat(paths, groups)
            sums = np.add.reduceat(np.exp(paths - np.repeat(top, np.diff(np.r_[groups, len(edge)]))), groups)
            total[end[groups]] = top + np.log(sums)
        share = np.cumsum(np.exp(weight - total[last]))
        tails = np.flatnonzero(np.r_[last[1:] != last[:-1], True])
        share -= np.repeat(np.r_[0.0, share[tails[:-1]]], np.diff(np.r_[-1, tails]))
        share[tails] = 1.0

        c, e = self.n_characters, self.n_edges
        if c + len(codes) > len(self.heads) or e + len(last) > len(self.first):
            self.forget(max(KNOWN_CHARACTERS, len(codes)), max(3 * KNOWN_CHARACTERS, len(last)))
            c = e = 0
        self.heads[c:c + len(codes)] = np.r_[0, tails[:-1] + 1] + e
        self.first[e:e + len(last)] = np.where(opens, -1, first - 1 + c)
        self.piece[e:e + len(last)] = np.where(piece < 0, -1 - codes[last], piece)
        self.share[e:e + len(last)] = share
        self.ends.update(zip(words, (ends - 1 + c).tolist()))
        self.n_characters, self.n_edges = c + len(codes), e + len(last)

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of non-empty texts, one after the other, and how many each
        text has."""
        split = [text.split(" ") for text in texts]
        words = set(chain.from_iterable(split))
        if new := words.difference(self.ends):
            before = len(self.ends)
            self.learn(list(new))
            if len(self.ends) < before + len(new):  # the tables were full and start anew
                self.forget(0, 0)
                self.learn(list(words))
        lengths = np.array([len(words) for words in split])
        state = np.fromiter(map(self.ends.__getitem__, chain.from_iterable(split)), np.int64, int(lengths.sum()))

        # Backward: all words of all texts draw their next piece at once.
        active, step, drawn = np.arange(len(state)), 0, []
        place = active - np.repeat(np.cumsum(lengths) - lengths, lengths)
        seed = mixed(np.repeat(seeds, lengths) + mixed(place.astype(np.uint64)))
        size = np.zeros(len(state), dtype=np.int64)
        while len(active):
            u = (mixed(seed[active] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
            edge, above = self.heads[state], np.arange(len(active))
            while len(above := above[u[above] >= self.share[edge[above]]]):
                edge[above] += 1
            piece, state, width = self.piece[edge], self.first[edge], np.ones(len(edge), dtype=np.int64)
            lost = np.flatnonzero(piece < 0)
            spelled, width[lost] = utf8_bytes(-1 - piece[lost])
            size[active] += width
            drawn.append((active, piece, width, lost, spelled))
            more = state >= 0
            active, state, step = active[more], state[more], step + 1

        # Words were drawn from their ends; put their pieces in reading order.
        after = np.cumsum(size)
        ids = np.empty(int(after[-1]), dtype=np.int32)
        for who, piece, width, lost, spelled in drawn:
            after[who] -= width
            ids[after[who]] = piece
            for k in range(4):
                part = lost[width[lost] > k]
                ids[after[who[part]] + k] = self.byte_ids[spelled[width[lost] > k, k]]
        return ids, np.add.reduceat(size, np.cumsum(lengths) - lengths)


@lru_cache(maxsize=2)
def piece_lattice(path: str) -> PieceLattice:
    """The lattice of the model file at ``path``, loaded once per worker."""
    return PieceLattice(path)


def slices(texts: pa.Array, most: int = BATCH_CHARACTERS) -> Iterator[slice]:
    """Cuts ``texts`` into runs of about ``most`` bytes, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) + 1, dtype=np.int64)
    cuts = [*(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip([0, *cuts], cuts))


def segmented(lattice: PieceLattice, texts: list[str | None], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of all texts, how many each text has, and whether they spell it."""
    rows = np.flatnonzero([bool(t) for t in texts])
    sizes, lossless = np.zeros(len(texts), dtype=np.int64), np.ones(len(texts), dtype=bool)
    if not len(rows):
        return np.empty(0, np.int32), sizes, lossless
    full = [texts[k] for k in rows]
    ids, sizes[rows] = lattice.sample(full, seeds[rows])
    spelled = list(map(lattice.spelling.__getitem__, ids.tolist()))
    if b"".join(spelled) != "".join([" " + t for t in full]).encode():
        ends = np.cumsum(sizes[rows]).tolist()
        lossless[rows] = [b"".join(spelled[a:b]) == (" " + t).encode() for a, b, t in zip([0, *ends], ends, full)]
    return ids, sizes, lossless


def sample_documents(documents: DataFrame, key: str, model_path: str, seed: int = 0) -> DataFrame:
    """One segmentation of every whole text of ``documents``, drawn at random.

    Returns ``key``, ``pieces`` (ids) and ``lossless`` (whether they spell the
    text), one row per input row.  The draw is fixed by the key, ``seed`` and the
    text; rows with equal or null keys draw alike.  Null texts have null pieces,
    empty ones none.  Characters without a piece are spelled in bytes.  A task
    holds the pieces of about ``BATCH_CHARACTERS`` at a time.
    """
    rows = documents.select(F.col(key).alias("key"), "text", F.xxhash64(key, F.lit(seed)).alias("seed"))

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model_path)
        for whole in batches:
            for part in slices(whole["text"]):
                batch = whole.slice(part.start, part.stop - part.start)
                texts, seeds = batch["text"], batch["seed"].to_numpy().view(np.uint64)
                ids, sizes, lossless = segmented(lattice, texts.to_pylist(), seeds)
                pieces = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(ids),
                                                  mask=texts.is_null() if texts.null_count else None)
                yield pa.RecordBatch.from_arrays([batch["key"], pieces, pa.array(lossless)], [key, "pieces", "lossless"])

    return rows.mapInArrow(sample, f"`{key}` {rows.schema['key'].dataType.simpleString()}, pieces array<int>, lossless boolean")


def decoded_pieces(ids: Column, model_path: str) -> Column:
    """The text that piece ids spell, exactly as it was encoded.  Null ids give
    null."""
    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        spell = piece_lattice(model_path).spelling.__getitem__
        texts = [None if not row.is_valid else b"".join(map(spell, row.values.to_numpy().tolist()))[1:].decode("utf-8", "replace")
                 for row in rows]
        return pa.array(texts, pa.string())

    return decode(ids)
