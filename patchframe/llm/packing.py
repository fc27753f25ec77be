"""Packing of tokenised documents into fixed-length training sequences.

Each task packs its own documents as they come: an item goes to the open sequence
with the least room that still holds it, found in a bitset keyed by free space, and
only a fixed number of sequences stay open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.bpe import default_vocabulary, load_bpe
from patchframe.llm.flat import text_chunks
from patchframe.session import ship_package

#: Sequences a task keeps open; when one more is needed, the fullest is closed.
OPEN_SEQUENCES = 1024

#: Sequence ids of one task; partition p numbers its sequences from p times this.
SEQUENCES_PER_TASK = 1 << 36


class BestFit:
    """Online best-fit with a bounded number of open bins."""

    def __init__(self, capacity: int, open_bins: int, first_id: int = 0):
        self.capacity, self.open_bins, self.next_id = capacity, open_bins, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.open = 0

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits &= ~(1 << free)
        self.open -= 1
        return found

    def add(self, size: int) -> tuple[int, int]:
        """Place an item of ``size`` (1 to capacity); returns its bin and its offset there."""
        fits = self.bits >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            found, free = self.next_id, self.capacity
            self.next_id += 1
        if left := free - size:
            if self.open == self.open_bins:  # the fullest has the least room left
                self._take((self.bits & -self.bits).bit_length() - 1)
            self.by_free[left].append(found)
            self.bits |= 1 << left
            self.open += 1
        return found, self.capacity - free


PIECE_FIELDS = [
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
]


def pack_texts(docs: DataFrame, length: int = 1024, end_token: int = 2, vocabulary: str | None = None,
               id_column: str = "doc_id", text_column: str = "text",
               open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Tokenise every whole text, end it with ``end_token``, and pack all into sequences.

    A text of at most ``length`` tokens stays whole.  A longer one is cut into pieces of
    exactly ``length``, after a first piece that takes the rest.  Returns one row per
    piece: the id column, ``piece`` (from 0), ``start`` (tokens of the document before
    it), its ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    A null or empty text is one piece that holds the end token alone.  Repeated rows are
    packed as often as they come; other columns are ignored, whatever their names.
    """
    path = vocabulary or default_vocabulary()
    ship_package(docs.sparkSession)
    source = docs.select(id_column, docs[text_column].cast("string").alias("text to pack"))
    schema = T.StructType([source.schema[id_column], *PIECE_FIELDS])

    def run(batches):
        encoder = load_bpe(path)
        bins = BestFit(length, open_sequences, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column(1)):
                ids, at = encoder.encode(data, offsets)
                ids = np.insert(ids, at[1:], end_token).astype("<u4")
                at = at + np.arange(len(at))
                sizes = np.diff(at)
                head = np.where(sizes > length, sizes % length, sizes)
                head[head == 0] = length
                pieces = (sizes - head) // length + 1
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * length)
                size = np.where(piece == 0, head[row], length)
                place = np.zeros((len(row), 2), np.int64)
                for i in np.argsort(-size, kind="stable"):  # large ones first, within what is at hand
                    place[i] = bins.add(int(size[i]))
                begin = at[row] + start
                raw = ids.tobytes()
                values = pa.array([raw[4 * b: 4 * (b + n)] for b, n in zip(begin.tolist(), size.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     values, pa.array(place[:, 0]), pa.array(place[:, 1])], names=schema.names)

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; one row per piece, ids as a CRC-32."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return piece_digests(pack_texts(docs, vocabulary=vocabulary))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and CRC-32 of their ids instead of the ids."""
    return pieces.select("doc_id", "piece", "start", F.expr("CAST(length(ids) / 4 AS BIGINT)").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
