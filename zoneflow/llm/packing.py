"""Packing of token sequences by vector bin packing.

Examples are placed into fixed-size training sequences under three limits at
once: tokens, segments (pieces of examples) and loss-bearing tokens.  The next
example for an open sequence is the one whose demands have the largest dot
product with the room left, so an example goes where it uses what is plentiful.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Examples that compete for an open sequence.
POOL_EXAMPLES = 1024
# ... and tokens they may hold before sequences are filled.
POOL_TOKENS = 1 << 21
# Sequences a task may number: ids of different tasks never meet.
TASK_SEQUENCES = 1 << 36


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


PIECE_FIELDS = {"start": "bigint", "length": "bigint", "ids": "binary", "example_tokens": "bigint",
                "loss_tokens": "bigint", "sequence_id": "bigint", "offset": "bigint"}


class Packer:
    """Places the examples of one task, in the order they arrive."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.int64)
        self.keys, self.ids, self.starts, self.prompts = [], [], [], []
        self.demands = np.empty((0, 3), dtype=np.int64)
        self.sequence = first_sequence
        self.pieces: list[tuple] = []

    def add(self, key, ids: bytes, prompt: int) -> None:
        """Queue one example: its ids (4 bytes each) and how many leading
        tokens bear no loss."""
        self.keys.append(key)
        self.ids.append(ids)
        self.starts.append(0)
        self.prompts.append(prompt)

    def _measure(self) -> None:
        known = len(self.demands)
        fresh = [(len(ids) // 4, 1, max(0, len(ids) // 4 - prompt))
                 for ids, prompt in zip(self.ids[known:], self.prompts[known:])]
        if fresh:
            self.demands = np.concatenate([self.demands, np.array(fresh, dtype=np.int64)])

    def _loss(self, k: int, start: int, length: int) -> int:
        return max(0, start + length - max(start, self.prompts[k]))

    def _place(self, k: int, length: int, offset: int) -> np.ndarray:
        """Put the next ``length`` tokens of example ``k`` into the open
        sequence; returns what they use."""
        start, ids = self.starts[k], self.ids[k]
        used = np.array([length, 1, self._loss(k, start, length)], dtype=np.int64)
        self.pieces.append((self.keys[k], start, length, ids[4 * start:4 * (start + length)],
                            len(ids) // 4, int(used[2]), self.sequence, offset))
        self.starts[k] += length
        self.demands[k] -= used
        self.demands[k, 1] = 1
        return used

    def _fill(self, tokens: int) -> None:
        """Fill one sequence of ``tokens`` tokens."""
        left, offset = self.room.copy(), 0
        left[0] = tokens
        scale = 1.0 / np.maximum(self.room, 1) ** 2
        while left[0] > 0 and left[1] > 0:
            waiting = self.demands[:, 0] > 0
            fits = waiting & (self.demands <= left).all(axis=1)
            if fits.any():
                score = np.where(fits, self.demands @ (left * scale), -1.0)
                k = int(score.argmax())
                length = int(self.demands[k, 0])
            else:
                k, length = self._longest_cut(np.flatnonzero(waiting), left)
                if not length:
                    break
            left -= self._place(k, length, offset)
            offset += length
        self.sequence += 1

    def _longest_cut(self, waiting: np.ndarray, left: np.ndarray) -> tuple[int, int]:
        """The example whose next tokens fill most of the open sequence."""
        best, most = -1, 0
        for k in waiting.tolist():
            start = self.starts[k]
            length = int(min(self.demands[k, 0], left[0], max(0, self.prompts[k] - start) + left[2]))
            if length > most:
                best, most = k, length
            if most == left[0]:
                break
        return best, most

    def _forget_placed(self) -> None:
        kept = np.flatnonzero(self.demands[:, 0] > 0)
        self.demands = self.demands[kept]
        for name in ("keys", "ids", "starts", "prompts"):
            values = getattr(self, name)
            setattr(self, name, [values[k] for k in kept.tolist()])

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of the sequences that can be filled now.

        While more examples may follow, a pool of them stays back to choose
        from.  At the end the remaining tokens go into sequences whose lengths
        are powers of two, which need no padding.
        """
        self._measure()
        size = int(self.room[0])
        while (tokens := self.demands[:, 0].sum()) >= size and (
                last or tokens > POOL_TOKENS or (self.demands[:, 0] > 0).sum() > POOL_EXAMPLES // 2):
            self._fill(size)
        while last and (left := int(self.demands[:, 0].sum())):
            self._fill(min(size, 1 << (left.bit_length() - 1)))
        self._forget_placed()
        pieces, self.pieces = self.pieces, []
        return pieces


def pack_examples(examples: DataFrame, key: str, tokens_of, limits: Limits = Limits(),
                  text: str = "text", prompt: str | None = None) -> DataFrame:
    """Pack every example of ``examples`` into sequences.

    ``tokens_of`` is a function without arguments that returns, on an executor,
    a function from an example's text and prompt to its ids (little-endian
    unsigned 32-bit numbers) and the number of leading tokens without loss.
    ``text`` and ``prompt`` name the columns that hold them.

    Returns ``key`` and, per piece: start, length, ids, example_tokens,
    loss_tokens, sequence_id and offset.  Every token lies in exactly one piece;
    an example without tokens has none.  Each task packs the rows it reads, one
    pool at a time, so nothing is shuffled and memory does not grow with the
    table.  Null texts count as empty; rows with a null or repeated key are
    packed like any other; other columns are ignored.  An empty table gives no
    rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    rows = examples.select(F.col(key).alias("key"), F.col(text).alias("text"),
                           (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"),
                           F.spark_partition_id().alias("task"))
    fields = {"key": rows.schema["key"].dataType.simpleString(), **PIECE_FIELDS}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokens_of(), None

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            types = [key_type, *(pa.binary() if kind == "binary" else pa.int64() for kind in PIECE_FIELDS.values())]
            return pa.RecordBatch.from_arrays(
                [pa.array(values, type=kind) for values, kind in zip(zip(*pieces), types)], names=list(fields))

        for batch in batches:
            if packer is None and batch.num_rows:
                packer = Packer(limits, batch.column("task")[0].as_py() * TASK_SEQUENCES)
                key_type = batch.schema.field("key").type
            for first in range(0, batch.num_rows, POOL_EXAMPLES // 2):
                columns = batch.slice(first, POOL_EXAMPLES // 2).to_pydict()
                for k, body, lead in zip(columns["key"], columns["text"], columns["prompt"]):
                    packer.add(k, *encode(body, lead))
                if pieces := packer.pack(last=False):
                    yield table(pieces)
        if packer is not None and (pieces := packer.pack(last=True)):
            yield table(pieces)

    return rows.mapInArrow(pack, ", ".join(f"{name} {kind}" for name, kind in fields.items())).withColumnRenamed("key", key)


def document_tokens(tokenizer_path: str, end_id: int):
    """Token function for plain documents: the text's ids, then ``end_id``;
    a prompt before it bears no loss."""

    def on_executor():
        from zoneflow.llm.tokenization import text_encoder

        encoder, end = text_encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()

        def encode(text, prompt):
            before = encoder.encode(prompt)
            return before + encoder.encode(text) + end, len(before) // 4

        return encode

    return on_executor
