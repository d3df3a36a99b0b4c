"""Removal of lines that repeat across a corpus, with a few edits or none.

Two lines within k edits share one of k + 1 segments of the shorter one, moved
by as many places as edits lie before it.  So each line is indexed by its
segments and probed by the substrings that can match those of lines at most k
characters shorter.

Longer lines may also differ in a share of their words.  Such lines have some
words in a row in common, so each is indexed by the smallest hash of every
window of that many words.  These keys also find a few changed characters, so
lines of enough words have no segments.

Hardly any key belongs to more than one line.  To find those that do, tasks send
their keys packed into bins, at a few bytes each.  Only lines that share a key are
read again, and compared by banded bit-parallel edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.graph import broadcast_if_small, connected_components, local_roots, meeting_cells
from zoneflow.session import materialize

MAX_EDITS = 2
# Shorter lines are copies only if they are equal: with so few characters, an
# edit or two makes another line ("Yes." and "Yet.").
MIN_CHARACTERS = 20
# Lines are copies, too, if at most one word in this many was edited.
WORDS_PER_EDIT = 20
# Words in a row that two such lines share at least: 19 equal words of 20, in two
# parts.  Longer lines share more.
COMMON_WORDS = 10
# From this many words on, they share more: 57 equal words of 60, in four parts.
LONG_WORDS = 60
LONG_COMMON_WORDS = 15
GRAM_WORDS = 5
# Scripts without spaces between words count by characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(f"(?!\\s)[{UNSPACED}]|[^\\s{UNSPACED}]+")
# By code point: 1 for white space, 2 for scripts without spaces, 0 for others.
CHARACTER_KINDS = np.zeros(0x110000, dtype=np.uint8)
CHARACTER_KINDS[[c for c in range(0x3001) if chr(c).isspace()]] = 1
for low, high in re.findall("(.)-(.)", UNSPACED):
    CHARACTER_KINDS[ord(low):ord(high) + 1] = np.where(CHARACTER_KINDS[ord(low):ord(high) + 1] == 1, 1, 2)
FACTOR = 0x9E3779B97F4A7C15
BLOCK_CHARACTERS = 250_000
BLOCK_TEXTS = 1_000
# Keys are dealt into bins by their highest bits; 32 more bits tell them apart there.
BIN_BITS = 10
# Keys that a task packs at a time.
PACKED_KEYS = 500_000
# Also finds the white space of other scripts.
NOT_BLANK = r"(?U)\S"
BLOCK_ROWS = 4_096
# Repeats that are sent to every task; beyond, documents are shuffled to them.
BROADCAST_NUMBERS = 2_000_000
HASH_SEED = 42
MEASURES = ["characters", "marks", "words", "word_marks"]


def shared_start(a: str | list[str], b: str | list[str]) -> int:
    """How many items two strings or lists have in common from their start on.
    Whole slices are compared, which costs far less than item by item."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def edit_distance(a: str | list[str], b: str | list[str], most: int) -> int:
    """Edit distance of two strings or lists of words, or ``most`` + 1 if it is larger.

    Only the 2 * ``most`` + 1 diagonals around the main one matter.  Their
    column of differences fits one number, and a few bitwise operations move it
    one character on.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    start = shared_start(a, b)
    a, b = a[start:], b[start:]
    end = shared_start(a[::-1], b[::-1])
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    width = 2 * most + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (k + width)
    rises, falls, distance = full & ~((1 << (width - most - 1)) - 1), 0, most
    for column, c in enumerate(b):
        # The highest bit stands for the row ``most`` below the diagonal.
        equal = places.get(c, 0) >> (column + most + 1) & full
        same = ((((equal & rises) + rises) ^ rises) | equal | falls) & full
        up, down = (falls | ~(same | rises)) & full, same & rises
        distance += not same & top
        if distance > 3 * most:
            return most + 1
        last = same, up, down
        rises, falls = (down | ~(same >> 1 | up)) & full, same >> 1 & up
    same, up, down = last
    rises, falls = (down << 1 | ~(same | up << 1 | 1)) & full, same & (up << 1 | 1)
    below = len(b) + most - len(a)
    rows = full & ~((1 << (width - below)) - 1)
    distance += (falls & rows).bit_count() - (rises & rows).bit_count()
    return min(distance, most + 1)


def probes(length: int, edits: int, shortest: int) -> list[tuple[int, int, int, bool]]:
    """Substrings to look up for a line of ``length`` characters: start, end,
    a number for the segment they must equal, and whether it is the line's own.

    A segment with i others before it moves by at most i places, and by at most
    ``edits`` - i places seen from the end.
    """
    found = []
    for shorter in range(edits + 1):
        other = length - shorter
        if other < shortest:
            break
        cuts = [other * k // (edits + 1) for k in range(edits + 2)]
        for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
            after = edits - k
            for move in range(max(-k, shorter - after), min(k, shorter + after) + 1):
                if 0 <= low + move and high + move <= length:
                    found.append((low + move, high + move, other * (edits + 1) + k, shorter == 0 and move == 0))
    return found


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode(), HASH_SEED)


def words(line: str) -> list[str]:
    return line.split() if line.isascii() else WORD.findall(line)


def parity_marks(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One bit for each of 64 classes of codes, set if a line has an odd number
    of them.  An edit changes two bits at most, which rules out most lines that
    merely share a key."""
    bits = np.uint64(1) << (codes.astype(np.uint64) & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, np.cumsum(lengths) - lengths)


@lru_cache(maxsize=2)
def growing_factors(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** ``bits`` powers of ``FACTOR`` and their inverses, modulo 2 ** 64."""
    factors = np.full((2, 1 << bits), [[FACTOR], [pow(FACTOR, -1, 1 << 64)]], dtype=np.uint64)
    return tuple(np.multiply.accumulate(factors, axis=1))


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(FACTOR)
    return codes ^ codes >> np.uint64(29)


def word_hashes(characters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (see ``words``) of joined lines, and how many words each
    line has.  All lines are taken at once, as splitting them costs far more."""
    kind = CHARACTER_KINDS[characters]
    first = np.cumsum(lengths) - lengths
    cut = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == 2))
    cut[first] = True
    starts = np.flatnonzero(cut & (kind != 1))
    counts = np.diff(np.append(np.searchsorted(starts, first), len(starts)))
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), counts
    # A polynomial of the characters; the powers grow along the whole text and
    # are taken back to the start of each word.
    powers, inverses = growing_factors(len(characters).bit_length())
    values = np.where(kind == 1, 0, characters + np.uint64(1)) * powers[:len(characters)]
    return mixed(np.add.reduceat(values, starts) * inverses[starts]), counts


def word_keys(codes: np.ndarray, lengths: np.ndarray, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of lines given by the hashes of their words (``common`` at least), and
    the number of the line of each key.

    Lines that share ``common`` words in a row share a key.
    """
    grams = codes[:len(codes) - GRAM_WORDS + 1].copy()
    for k in range(1, GRAM_WORDS):
        grams = grams * np.uint64(FACTOR) + codes[k:k + len(grams)]
    count = len(codes) - common + 1
    lowest = np.minimum.reduce([grams[k:k + count] for k in range(common - GRAM_WORDS + 1)])
    owner = np.repeat(np.arange(len(lengths)), lengths)
    inside = owner[:count] == owner[common - 1:]
    fresh = np.append(True, (lowest[1:] != lowest[:-1]) | (owner[1:count] != owner[:count - 1]))
    chosen = np.flatnonzero(inside & fresh)
    # The smallest of many hashes is small: mixed again, keys fill all bins alike.
    return mixed(lowest[chosen]), owner[chosen]


def segment_keys(characters: np.ndarray, lengths: np.ndarray, plans: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Keys of joined lines for the substrings in their ``plans`` (see ``probes``), the
    number of the line of each key, and whether it is the line's own."""
    powers, inverses = growing_factors(len(characters).bit_length())
    sums = np.append(np.uint64(0), np.cumsum((characters + np.uint64(1)) * powers[:len(characters)], dtype=np.uint64))
    owner = np.repeat(np.arange(len(lengths)), [len(plan) for plan in plans])
    start, end, segment, own = np.concatenate(plans).T
    first = (np.cumsum(lengths) - lengths)[owner]
    codes = (sums[first + end] - sums[first + start]) * inverses[first + start]
    return mixed(mixed(codes) + segment.astype(np.uint64)), owner, own


def words_in_common(edits: int, common: int) -> int:
    """Words from which a line shares ``common`` words in a row with every line at
    most ``edits`` characters apart.  An edit touches three words at most: it may
    replace one that is a single character and join its neighbours."""
    return (common - 1) * (edits + 1) + 3 * edits + 1


def packed_keys(keys: np.ndarray, lines: np.ndarray) -> pa.RecordBatch:
    """One row per bin: the keys in it and the lines that have them.  The lowest bit
    of a key says whether it is the line's own."""
    order = np.argsort(keys)
    keys, lines = keys[order], lines[order]
    bins = np.arange(1 << BIN_BITS)
    cuts = np.append(np.searchsorted(keys, bins.astype(np.uint64) << np.uint64(64 - BIN_BITS)), len(keys))
    short = (keys >> np.uint64(32 - BIN_BITS)).astype(np.uint32) & ~np.uint32(1) | (keys & np.uint64(1)).astype(np.uint32)
    columns = [pa.Array.from_buffers(pa.binary(), len(bins), [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)]) for values in (short, lines)]
    return pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), *columns], names=["bin", "keys", "lines"])


def blocks(lengths: np.ndarray) -> list[slice]:
    """Slices of lines with about ``BLOCK_CHARACTERS`` each, as arrays of all
    characters of a batch would take much memory."""
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // BLOCK_CHARACTERS)) + 1
    return [slice(low, high) for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(lengths)]) if low < high]


def line_keys(documents: DataFrame, edits: int, shortest: int) -> DataFrame:
    """Keys of the different lines of each task, packed (see ``packed_keys``).  Lines
    are named by their hashes, and meet by a key that one of them has as its own."""
    plans: dict[int, np.ndarray] = {}
    few = words_in_common(edits, COMMON_WORDS)
    many = max(LONG_WORDS, words_in_common(edits, LONG_COMMON_WORDS))
    # A line may be some words shorter than one that is just long enough.
    windows = [(WORDS_PER_EDIT - 1, many, COMMON_WORDS),
               (many - max(2 * edits, many // WORDS_PER_EDIT), np.inf, LONG_COMMON_WORDS)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, count = [], 0
        for texts in (batch.column("text").slice(k, BLOCK_TEXTS) for batch in batches
                      for k in range(0, batch.num_rows, BLOCK_TEXTS)):
            lines = list({line for text in texts.to_pylist() if text for line in text.split("\n")
                          if len(line) >= shortest})
            lengths = np.array([len(line) for line in lines], dtype=np.int64)
            for block in blocks(lengths):
                for found in block_keys(lines[block], lengths[block]):
                    kept.append(found)
                    count += len(found[0])
                if count >= PACKED_KEYS:
                    yield packed_keys(*map(np.concatenate, zip(*kept)))
                    kept, count = [], 0
        if count:
            yield packed_keys(*map(np.concatenate, zip(*kept)))

    def block_keys(lines: list[str], lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        characters = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        hashes = np.array([line_hash(line) for line in lines], dtype=np.uint64).view(np.int64)
        codes, sizes = word_hashes(characters, lengths)
        short = sizes < few
        if short.any():
            for length in set(lengths[short].tolist()) - plans.keys():
                plans[length] = np.array(probes(length, edits, shortest), dtype=np.int64)
            found, owner, own = segment_keys(characters[np.repeat(short, lengths)], lengths[short],
                                             [plans[length] for length in lengths[short].tolist()])
            yield found & ~np.uint64(1) | own.astype(np.uint64), hashes[short][owner]
        for low, high, common in windows:
            chosen = (sizes >= low) & (sizes < high)
            if chosen.any():
                found, owner = word_keys(codes[np.repeat(chosen, sizes)], sizes[chosen], common)
                yield found | np.uint64(1), hashes[chosen][owner]

    return documents.select("text").mapInArrow(keys, "bin int, keys binary, lines binary")


def keys_of_several_lines(packed: DataFrame) -> DataFrame:
    """Rows (key, line, own) of the packed keys that different lines have."""
    def meeting(rows: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint32)
        lines = np.frombuffer(b"".join(rows.column("lines").to_pylist()), np.int64)
        order = np.argsort(keys)
        keys, lines = keys[order], lines[order]
        starts = np.flatnonzero(np.append(True, keys[1:] >> 1 != keys[:-1] >> 1)[:len(keys)])
        if len(keys):
            several = np.minimum.reduceat(lines, starts) != np.maximum.reduceat(lines, starts)
            several = np.repeat(several, np.diff(np.append(starts, len(keys))))
            keys, lines = keys[several], lines[several]
        key = (keys >> 1).astype(np.int64) | rows.column("bin")[0].as_py() << 32
        return pa.table({"key": key, "line": lines, "own": pa.array((keys & 1).astype(bool))})

    return packed.groupBy("bin").applyInArrow(meeting, "key bigint, line bigint, own boolean")


def described_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (line, text) with what rules out most pairs at a glance: numbers of
    ``characters`` and ``words``, and the marks of both (see ``parity_marks``)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            lengths = np.array([len(text) for text in texts], dtype=np.int64)
            for block in blocks(lengths):
                values = measures("".join(texts[block]), lengths[block])
                rows = batch.slice(block.start, block.stop - block.start)
                yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in ("line", "text")), *map(pa.array, values)],
                                                 names=["line", "text", *MEASURES])

    def measures(text: str, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes, sizes = word_hashes(characters, lengths)
        word_marks = np.zeros(len(lengths), dtype=np.uint64)
        if len(codes):
            word_marks[sizes > 0] = parity_marks(codes, sizes[sizes > 0])
        return lengths, parity_marks(characters, lengths).view(np.int64), sizes, word_marks.view(np.int64)

    return lines.select("line", "text").mapInArrow(
        describe, "line bigint, text string, " + ", ".join(f"{name} bigint" for name in MEASURES))


def linked_rows(rows: pa.Table, edits: int, near=None) -> np.ndarray:
    """First row that each of ``rows`` (sorted by cell) is linked to, directly or
    by chains, within its cell.

    Rows are linked if their sizes and marks allow for few enough edits of
    characters or words and ``near`` (two rows, the most edits of words and of
    characters), if given, agrees.  They are compared with the next one, then the
    one after it and so on; pairs that are linked already are not compared again.
    """
    cell, roots = rows.column("cell").to_numpy(), np.arange(rows.num_rows)
    together = np.arange(rows.num_rows)  # rows whose cell reaches as far as the other one
    characters, marks, sizes, word_marks = (rows.column(name).to_numpy() for name in MEASURES)

    def fits(a: np.ndarray, b: np.ndarray, most, size: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return (np.abs(size[a] - size[b]) <= most) & (np.bitwise_count((marks[a] ^ marks[b]).view(np.uint64)) <= 2 * most)

    for shift in range(1, rows.num_rows):
        together = together[:np.searchsorted(together, rows.num_rows - shift)]
        together = together[cell[together] == cell[together + shift]]
        if not len(together):
            break
        a = together[roots[together] != roots[together + shift]]
        if not len(a):
            continue
        most = np.maximum(sizes[a], sizes[a + shift]) // WORDS_PER_EDIT
        by_characters = np.where(fits(a, a + shift, edits, characters, marks), edits, 0)
        by_words = np.where(fits(a, a + shift, most, sizes, word_marks), most, 0)
        fit = by_characters + by_words > 0
        a, by_characters, by_words = a[fit], by_characters[fit], by_words[fit]
        if near:
            a = np.array([k for k, *edits_allowed in zip(a.tolist(), by_words.tolist(), by_characters.tolist())
                          if near(k, k + shift, *edits_allowed)], dtype=int)
        if len(a):
            roots = local_roots(len(roots), a, a + shift, roots)
    return roots


def whole_cells(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Rows sorted by cell in tables of about ``block_rows`` that cut no cell."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = table if kept is None else pa.concat_tables([kept, table])
        if kept.num_rows > block_rows:
            cell = kept.column("cell").to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield kept.slice(0, cut)
                kept = kept.slice(cut)
    if kept is not None and kept.num_rows:
        yield kept


def shared_keys(keys: DataFrame) -> DataFrame:
    """Keys by which different lines meet.  Each task sums up its rows first, so
    a key that very many lines have loads no single task."""
    return (keys.groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last"), F.max("own").alias("indexed"))
            .filter((F.col("first") != F.col("last")) & F.col("indexed")).select("key"))


def line_links(documents: DataFrame, edits: int = MAX_EDITS, shortest: int = MIN_CHARACTERS,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between hashes of different lines that connect all lines at
    most ``edits`` characters or one word in ``WORDS_PER_EDIT`` apart, directly or
    by chains."""
    keys = materialize(keys_of_several_lines(line_keys(documents, edits, shortest)))
    members = materialize(keys.join(broadcast_if_small(shared_keys(keys)), "key").select("key", "line").distinct())
    texts = (documents.select(F.explode(F.split("text", "\n")).alias("text")).withColumn("line", F.xxhash64("text"))
             .join(broadcast_if_small(members.select("line").distinct()), "line", "left_semi").dropDuplicates(["line"]))
    texts = materialize(described_lines(texts))
    measures = broadcast_if_small(texts.drop("text"))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines that may be near another one, in cells named by their lines, so
        that lines that meet by several keys are compared once."""
        for rows in whole_cells(batches, block_rows):
            roots, line = linked_rows(rows, edits), rows.column("line").to_numpy()
            names = np.zeros(len(roots), dtype=np.uint64)
            np.add.at(names, roots, line.view(np.uint64))
            kept = np.flatnonzero(np.bincount(roots, minlength=len(roots))[roots] > 1)
            yield pa.RecordBatch.from_arrays([pa.array(names[roots[kept]].view(np.int64)), pa.array(line[kept])],
                                             names=["cell", "line"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches, block_rows):
            line, texts = rows.column("line").to_numpy(), rows.column("text").to_pylist()
            forms = [[(form, set(form)) for form in (words(text), text)] for text in texts]

            def near(a: int, b: int, *edits_allowed: int) -> bool:
                # An edit takes one part away and adds one at most.
                return any(most and len(parts ^ others) <= 2 * most and edit_distance(form, other, most) <= most
                           for (form, parts), (other, others), most in zip(forms[a], forms[b], edits_allowed))

            roots = linked_rows(rows, edits, near)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(line[linked]), pa.array(line[roots[linked]])], names=["a", "b"])

    def by_cell(rows: DataFrame) -> DataFrame:
        return rows.repartition("cell").sortWithinPartitions("cell")

    cells = meeting_cells(members, ["key"], "line", block_rows).select("cell", "line").join(measures, "line")
    near = materialize(by_cell(cells).mapInArrow(promising, "cell bigint, line bigint").distinct())
    return by_cell(broadcast_if_small(near).join(texts, "line")).mapInArrow(compare, "a bigint, b bigint")


def repeated_lines(documents: DataFrame, key: str, edits: int = MAX_EDITS, shortest: int = MIN_CHARACTERS) -> DataFrame:
    """Numbers (from 0) of the lines of each document that repeat an earlier one.

    Lines at most ``edits`` characters, or one word in ``WORDS_PER_EDIT``, apart,
    directly or by chains, form a class; its first line by ``key`` and number stays.  Lines under ``shortest``
    characters form one only with equal lines, and blank ones, which separate
    paragraphs, form none.  Returns ``key`` and ``repeats`` for documents
    that have such lines.  Rows that share a key, null included, count as one
    document, so copies of a row keep the same lines.  Null and empty texts have
    none.
    """
    lines = materialize(
        documents.select(F.col(key).alias("key"), F.posexplode(F.split("text", "\n")).alias("number", "text"))
        .filter((F.length("text") >= shortest) | F.col("text").rlike(NOT_BLANK))
        .select(F.struct("key", "number").alias("place"), F.xxhash64("text").alias("line"),
                F.crc32(F.col("text").cast("binary")).alias("check")))
    roots = connected_components(line_links(documents, edits, shortest)).select(F.col("node").alias("line"), "root")
    classes = (lines.groupBy("line", "check").agg(F.min("place").alias("place"), F.count(F.lit(1)).alias("lines"))
               .join(roots, "line", "left").filter("root is not null or lines > 1")
               .withColumn("class", F.coalesce("root", "line")).withColumn("part", F.when(F.col("root").isNull(), F.col("check"))))
    firsts = classes.groupBy("class", "part").agg(F.min("place").alias("first"))
    named = classes.alias("c").join(firsts.alias("f"), (F.col("c.class") == F.col("f.class"))
                                    & F.col("c.part").eqNullSafe(F.col("f.part"))).select("line", "check", "first")
    return (lines.join(named, ["line", "check"]).filter("place != first")
            .groupBy(F.col("place.key").alias(key)).agg(F.collect_set("place.number").alias("repeats")))


def without_repeated_lines(documents: DataFrame, key: str, edits: int = MAX_EDITS,
                           shortest: int = MIN_CHARACTERS, counted: str = "repeats") -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, and the number of
    lines cut as ``counted`` (in place of any column of that name).  All rows and
    other columns stay."""
    found = materialize(repeated_lines(documents, key, edits, shortest)).select(F.col(key).alias("key"), "repeats")
    # Rows hold as many numbers as their documents have repeats, so both count.
    numbers = found.agg(F.sum(F.size("repeats") + 1)).first()[0] or 0
    found = F.broadcast(found) if numbers <= BROADCAST_NUMBERS else found
    rows = documents.select(F.struct("*").alias("document"))
    old = {c: F.col("document").getField(c) for c in documents.columns if c != counted}
    left = F.array_join(F.filter(F.split(old["text"], "\n"), lambda line, k: ~F.array_contains("repeats", k)), "\n")
    new = old | {"text": F.when(F.col("repeats").isNull(), old["text"]).otherwise(left)}
    return (rows.join(found, old[key].eqNullSafe(F.col("key")), "left")
            .select(*(value.alias(c) for c, value in new.items()), F.coalesce(F.size("repeats"), F.lit(0)).alias(counted)))
