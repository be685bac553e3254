"""Packing of token sequences into training sequences by vector bin packing.

An example has three demands: tokens, one segment, and tokens that bear loss. A
sequence has a limit on each. The next example placed is the one whose demands
have the largest dot product with what the sequence has left, each as a share
of its limit, which balances the limits against one another.

Every task packs the documents it reads, holding a bounded pool of them, so no
data moves between tasks. An example may be cut, and then fills a sequence to
its last token. What is left at a task's end goes into sequences whose lengths
are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from routestats.llm.hashing import slabs
from routestats.llm.tables import as_rows
from routestats.llm.tokens import word_encoder

MAX_TOKENS = 4096
#: So many documents share a sequence at most, which keeps sequences from being made of scraps.
MAX_SEGMENTS = 16
END_ID = 2
POOL = 512
SLAB_BYTES = 1 << 20


class Packer:
    """Places pieces (example, start, length, tokens without loss at its front) into sequences, a pool at a time."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_sequence: int = 0):
        self._limits = np.array([max_tokens, max_segments, max_loss], np.int64)
        self._next = first_sequence
        self._pool: list[tuple[int, int, int, int]] = []

    def add(self, example: int, length: int, without_loss: int) -> None:
        self._pool.append((example, 0, length, min(without_loss, length)))

    def __len__(self) -> int:
        return len(self._pool)

    def examples(self) -> list[int]:
        """The examples that still have a piece to place."""
        return [example for example, *_ in self._pool]

    def _head(self, left: np.ndarray, piece: tuple[int, int, int, int]) -> int:
        """Tokens of a piece that fit into what is left when it may be cut."""
        return int(min(left[0], piece[2], piece[3] + left[2])) if left[1] > 0 else 0

    def pack(self, keep: int = 0) -> Iterator[tuple[int, int, int, int, int]]:
        """(example, start, length, sequence, offset) until at most ``keep`` pieces, or less than a sequence, are left."""
        pool = self._pool
        demands = np.array([(n, 1, n - free) for _, _, n, free in pool], np.int64).reshape(-1, 3)
        live = np.ones(len(pool), bool)

        def shorten(pick: int, size: int, piece: tuple[int, int, int, int]) -> None:
            example, start, length, free = piece
            pool[pick] = example, start + size, length - size, max(0, free - size)
            demands[pick] = length - size, 1, length - size - pool[pick][3]
            live[pick] = size < length

        while live.sum() > keep and demands[live, 0].sum() >= self._limits[0]:
            left, placed = self._limits.copy(), []
            while left[0] > 0:
                fits = live & (demands <= left).all(axis=1)
                if fits.any() and (left[1] > 1 or not placed):
                    score = demands @ (left / self._limits.astype(float) ** 2)
                    pick = int(np.argmax(np.where(fits, score, -1.0)))
                    size = pool[pick][2]
                else:
                    # Nothing fits whole, or this is the last piece allowed: the longest is cut to fill the sequence.
                    pick = int(np.argmax(np.where(live, demands[:, 0], -1))) if live.any() else -1
                    size = self._head(left, pool[pick]) if pick >= 0 else 0
                    if size <= 0:
                        break
                placed.append((pick, size, pool[pick]))
                left -= (size, 1, max(0, size - pool[pick][3]))
                shorten(pick, size, pool[pick])
            # A sequence that another limit ends early is cut back to a power of two, which needs no padding.
            length = sum(size for _, size, _ in placed)
            surplus = length - (1 << (length.bit_length() - 1)) if left[0] > 0 else 0
            while surplus:
                pick, size, piece = placed.pop()
                kept = max(0, size - surplus)
                surplus -= size - kept
                shorten(pick, kept, piece)
                if kept:
                    placed.append((pick, kept, piece))
            offset = 0
            for _, size, (example, start, _, _) in placed:
                yield example, start, size, self._next, offset
                offset += size
            self._next += 1
        self._pool = [p for p, open_ in zip(pool, live) if open_]

    def finish(self) -> Iterator[tuple[int, int, int, int, int]]:
        """Place everything left, the last of it in sequences as long as a power of two."""
        yield from self.pack()
        while self._pool:
            # The largest power of two that the pieces left can fill within the limits.
            left, pieces = self._limits.copy(), []
            for piece in self._pool:
                size = self._head(left, piece)
                if size <= 0:
                    break
                pieces.append(size)
                left -= (size, 1, max(0, size - piece[3]))
                if size < piece[2]:
                    break
            room, offset = 1 << (sum(pieces).bit_length() - 1), 0
            for size in pieces:
                if offset == room:
                    break
                size = min(size, room - offset)
                example, start, length, free = self._pool.pop(0)
                yield example, start, size, self._next, offset
                offset += size
                if size < length:
                    self._pool.insert(0, (example, start + size, length - size, max(0, free - size)))
            self._next += 1


def _pieces(definition: str, end_id: int, limits: tuple[int, int, int]):
    names = ["row", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        packer = Packer(*limits, first_sequence=TaskContext.get().partitionId() << 32)
        held: dict[int, tuple[pa.Array, np.ndarray]] = {}  # row and ids of every example in the pool
        seen = 0

        def placed(places: Iterator[tuple[int, int, int, int, int]]) -> Iterator[pa.RecordBatch]:
            places = list(places)
            if places:
                ids = [held[e][1][start:start + n] for e, start, n, _, _ in places]
                numbers = np.array(places, np.int64)
                yield pa.record_batch([
                    pa.concat_arrays([held[e][0] for e, *_ in places]), pa.array(numbers[:, 1]), pa.array(numbers[:, 2]),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(numbers[:, 2])]).astype(np.int32),
                                             pa.array(np.concatenate(ids).astype(np.int32))),
                    pa.array([zlib.crc32(i.tobytes()) for i in ids], pa.int64()),
                    pa.array([len(held[e][1]) for e, *_ in places], pa.int64()), pa.array(numbers[:, 3]), pa.array(numbers[:, 4]),
                ], names=names)

        for slab in slabs(batches, 1, SLAB_BYTES):
            ids, offsets = encode(slab.column(1))
            prompts, prompt_offsets = encode(slab.column(2))
            rows = slab.column(0).take(pa.array(range(len(slab))))  # a copy, since a part of the batch would hold all its texts
            for i in range(len(slab)):
                prompt = prompts[prompt_offsets[i]:prompt_offsets[i + 1]]
                own = np.concatenate([prompt, ids[offsets[i]:offsets[i + 1]], [end_id]]).astype("<u4")
                held[seen] = rows.slice(i, 1), own
                packer.add(seen, len(own), len(prompt))
                seen += 1
                if len(packer) >= POOL:
                    yield from placed(packer.pack(keep=POOL // 2))
                    held = {e: held[e] for e in packer.examples()}
        yield from placed(packer.finish())

    return run


def pack_documents(docs: DataFrame, tokenizer: str, text_col: str = "text", prompt_col: str | None = None,
                   max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss: int | None = None,
                   end_id: int = END_ID) -> DataFrame:
    """Per piece: ``row`` (the document's other columns), ``start``, ``length``, ``ids``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's ids are those of its prompt, if there is one, then those of its
    text, then ``end_id``. The prompt bears no loss. No sequence has more than
    ``max_tokens`` tokens, ``max_segments`` pieces or ``max_loss`` tokens that
    bear loss; the last is not limited unless given. Every sequence is full or as
    long as a power of two, so none needs padding. A NULL or empty text
    has the end id alone, repeated rows are packed each, and an empty table
    gives an empty one. ``tokenizer`` is a tokenizer's definition.
    """
    rows = as_rows(docs, text_col)
    prompt = F.col("row").getField(prompt_col).cast("string") if prompt_col else F.lit("")
    fields = [*((c, LongType()) for c in ("start", "length")), ("ids", ArrayType(IntegerType())),
              *((c, LongType()) for c in ("ids_crc32", "doc_tokens", "sequence_id", "offset"))]
    schema = StructType([StructField("row", rows.schema["row"].dataType), *[StructField(c, kind) for c, kind in fields]])
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    return rows.select("row", "text", prompt.alias("prompt")).mapInArrow(_pieces(tokenizer, end_id, limits), schema)
