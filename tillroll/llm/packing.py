"""Packing of tokenised documents into fixed-length training sequences.

Documents of a full window or more give whole windows first. What remains of them is
pooled, and each window is filled by minimum bin slack: a subset-sum table, held as one
bitset per length, tells which multiset of pooled lengths comes closest to the
capacity; tracing the table back gives how many pieces of each length to take. Only
when no multiset fits exactly is a piece cut to fill the rest. The last tokens of a
task, less than a window, form sequences whose lengths are powers of two, which need
no padding either.

Each task packs the documents it reads, so nothing is shuffled and memory is bounded
by the pool; a task run again gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.tokens import encoder

POOL = 1024
Piece = tuple  # (id, first token in its document, tokens of the document, ids as bytes)


def closest_lengths(counts: dict[int, int], capacity: int) -> list[int]:
    """The multiset of available lengths whose sum is largest within ``capacity``."""
    reach, mask, steps = 1, (1 << (capacity + 1)) - 1, []
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        left, copies = min(counts[length], capacity // length), 1
        while left:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= (reach << (length * copies)) & mask
            left -= copies
            copies *= 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * copies
            total -= length * copies
    return chosen


class _Packer:
    """Turns pieces into rows ``(piece, sequence, offset)``."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[Piece]] = {}
        self.pooled = 0

    def _keep(self, piece: Piece) -> None:
        self.pool.setdefault(len(piece[3]) // 4, []).append(piece)
        self.pooled += 1

    def _take(self, length: int) -> Piece:
        pieces = self.pool[length]
        piece = pieces.pop()
        if not pieces:
            del self.pool[length]
        self.pooled -= 1
        return piece

    def _cut(self, length: int) -> Piece:
        """A piece of ``length`` tokens from the longest pooled piece; its rest stays."""
        doc, start, total, ids = self._take(max(self.pool))
        if len(ids) > 4 * length:
            self._keep((doc, start + length, total, ids[4 * length :]))
        return doc, start, total, ids[: 4 * length]

    def _sequence(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.sequence, offset
            offset += len(piece[3]) // 4
        self.sequence += 1

    def _window(self) -> Iterator[tuple]:
        pieces = [self._take(max(self.pool))]
        room = self.capacity - len(pieces[0][3]) // 4
        counts = {length: len(held) for length, held in self.pool.items()}
        for length in closest_lengths(counts, room):
            pieces.append(self._take(length))
            room -= length
        while room:
            pieces.append(self._cut(min(room, max(self.pool))))
            room -= len(pieces[-1][3]) // 4
        return self._sequence(pieces)

    def add(self, doc: object, ids: bytes) -> Iterator[tuple]:
        total, step = len(ids) // 4, 4 * self.capacity
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield from self._sequence([(doc, at // 4, total, ids[at : at + step])])
        if whole < len(ids):
            self._keep((doc, whole // 4, total, ids[whole:]))
        while self.pooled > POOL:
            yield from self._window()

    def finish(self) -> Iterator[tuple]:
        tokens = sum(length * len(held) for length, held in self.pool.items())
        while tokens >= self.capacity:
            yield from self._window()
            tokens -= self.capacity
        while tokens:
            room = size = 1 << (tokens.bit_length() - 1)
            pieces = []
            while room:
                pieces.append(self._cut(min(room, max(self.pool))))
                room -= len(pieces[-1][3]) // 4
            yield from self._sequence(pieces)
            tokens -= size


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_token: int = 1, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is the ids of its text (a null text is empty) and ``end_token``. One row
    per piece: ``id_col``, ``start`` (tokens of the document before it), ``length``,
    ``tokens`` (ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). Rows that repeat an id,
    or have none, are packed as documents of their own. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    ddl = f"id {kind}, start long, doc_tokens long, tokens binary, sequence_id long, offset long, length long"
    schema = to_arrow_schema(source.sparkSession.createDataFrame([], ddl).schema)
    end = end_token.to_bytes(4, "little")

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [*zip(*rows, strict=True), [len(row[3]) // 4 for row in rows]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer_path)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows += packer.add(doc, texts.encode(text.as_py() or "") + end)
                if len(rows) >= 1000:
                    yield batch_of(rows)
                    rows = []
        texts.forget()  # workers go on to other tasks
        rows += packer.finish()
        for at in range(0, len(rows), 1000):
            yield batch_of(rows[at : at + 1000])

    packed = source.mapInArrow(pack, ddl)
    return packed.select(F.col("id").alias(id_col), "start", "length", "tokens", "doc_tokens", "sequence_id", "offset")
