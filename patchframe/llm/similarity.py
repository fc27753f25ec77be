"""Exact Jaccard join of documents on word shingles.

The join is a sparse matrix product of document by shingle incidence, computed in
blocks.  Blocks of columns (ranges of shingle hashes) first count how many documents
share each shingle.  A partner must share a large part of a document's shingles, so
most documents drop out there, whatever single passages they share.  Blocks of rows
then accumulate the overlap counts of the documents that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.components import connected_components, written
from patchframe.llm.flat import (LOWER, hash_spans, map_texts, mix, offsets_of, packed, ranges, text_chunks, windows,
                                 word_spans)
from patchframe.session import ship_package

#: Words of a shingle, and the smallest similarity of a link in percent.
SHINGLE_WORDS = 5
MIN_PERCENT = 80

#: Shingles of one block of rows in the matrix product, and of one block of columns; they bound the memory of a task.
BLOCK_SHINGLES = 1_000_000
COLUMN_SHINGLES = 3_000_000

_TOP = np.uint64(32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending within a text, and their offsets."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    own = hash_spans(data, starts, ends)
    hashes, _, at = windows(own, first, words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):  # the whole sequence is the one shingle; its word count keeps it apart from longer ones
        whole = counts[short].astype(np.uint64)
        for k in range(words - 1):
            has = counts[short] > k
            whole[has] = mix(whole[has] * np.uint64(0xD1342543DE82EF95) + own[first[:-1][short[has]] + k])
        hashes, text = np.r_[hashes, whole], np.r_[text, short]
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    keep = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])] if len(text) else np.zeros(0, bool)
    return hashes[keep], offsets_of(np.bincount(text[keep], minlength=len(offsets) - 1))


def set_keys(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set; equal sets have equal keys, and the empty set has 0."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019)), out=sums[1:])
    return np.where(np.diff(at) > 0, mix(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)), 0)


def _set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``n_shingles`` and ``set_key``."""
    def kernel():
        def measure(data, offsets):
            hashes, at = shingle_sets(data, offsets, words)
            return [np.diff(at), set_keys(hashes, at).view(np.int64)]
        return measure

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType())]
    return map_texts(docs, "text", ["doc_id"], fields, kernel)


def _packed_numbers(values: np.ndarray) -> bytes:
    """Numbers in two bytes each where all fit, else in four."""
    return values.astype(np.uint16 if values.max() < 1 << 16 else np.uint32).tobytes()


def _read_numbers(data: pa.Buffer, kind, count: int) -> np.ndarray:
    """The ``count`` numbers of :func:`_packed_numbers`."""
    return np.frombuffer(data, np.uint16 if len(data) == 2 * count else np.uint32).astype(kind)


def _packed_steps(values: np.ndarray) -> bytes:
    """Ascending numbers as their steps, in as few bytes each as the largest step needs."""
    steps = np.diff(values)
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return values[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked_steps(data: pa.Buffer, count: int) -> np.ndarray:
    """The numbers of :func:`_packed_steps`."""
    values = np.zeros((count, 8), np.uint8)
    values[0] = np.frombuffer(data, np.uint8, 8)
    if count > 1:
        steps = np.frombuffer(data, np.uint8, offset=8).reshape(count - 1, -1)
        values[1:, : steps.shape[1]] = steps
    return np.cumsum(values.view("<u8").ravel(), dtype=np.uint64)


def _column_blocks(docs: DataFrame, words: int, blocks: int) -> DataFrame:
    """The incidence matrix cut into ``blocks`` ranges of shingle hashes.

    Each row packs, for one run of texts and one block, the hashes and the set that each
    belongs to; a set that several texts of a task have is sent once.
    """
    def runs(batches):
        """Distinct new sets of a task, in runs of about a block's shingles."""
        sent, waiting, held = np.zeros(0, np.uint64), [], 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                hashes, at = shingle_sets(data, offsets, words)
                keys, where = np.unique(set_keys(hashes, at), return_index=True)
                fresh = (keys != 0) & ~np.isin(keys, sent)
                keys, where = keys[fresh], where[fresh]
                sent = np.concatenate([sent, keys])
                sizes = at[where + 1] - at[where]
                waiting.append((keys, sizes, hashes[ranges(at[where], sizes)]))
                held += len(waiting[-1][2])
                if held >= BLOCK_SHINGLES:
                    yield [np.concatenate(part) for part in zip(*waiting)]
                    waiting, held = [], 0
        if held:
            yield [np.concatenate(part) for part in zip(*waiting)]

    def cut(batches):
        for keys, sizes, hashes in runs(batches):
            owner = np.repeat(np.arange(len(keys), dtype=np.uint32), sizes)
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            block = ((hashes >> _TOP) * np.uint64(blocks)) >> _TOP
            begins = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            for a, z in zip(begins, np.r_[begins[1:], len(block)]):
                here, local = np.unique(owner[a:z], return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([block[a]], pa.int32()), pa.array([_packed_steps(hashes[a:z])]),
                    pa.array([_packed_numbers(local)]),
                    pa.array([keys[here].tobytes()]), pa.array([_packed_numbers(sizes[here])])],
                    ["block", "hashes", "owners", "keys", "sizes"])

    return docs.select("text").mapInArrow(cut, "block int, hashes binary, owners binary, keys binary, sizes binary")


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(v, kind) for v in column.to_pylist())])


def _shared_columns(rows: int):
    """For one block of columns: the entries whose shingle is in two sets or more.

    Returns them packed by ranges of set keys, each with the number of sets that share
    its shingle (numbers above 65,535 count alike).
    """
    def share(table: pa.Table) -> pa.Table:
        hashes, keys, sizes, owners, before = [], [], [], [], 0
        for own, key, size, steps in zip(*(table[c] for c in ("owners", "keys", "sizes", "hashes"))):
            keys.append(np.frombuffer(key.as_buffer(), np.uint64))
            sizes.append(_read_numbers(size.as_buffer(), np.uint32, len(keys[-1])))
            count = len(own.as_buffer()) // (2 if len(keys[-1]) <= 1 << 16 else 4)
            owners.append(_read_numbers(own.as_buffer(), np.int32, count) + np.int32(before))
            hashes.append(_unpacked_steps(steps.as_buffer(), count))
            before += len(keys[-1])
        hashes, keys, sizes, owners = (np.concatenate(part) for part in (hashes, keys, sizes, owners))
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        del order
        again = hashes[1:] == hashes[:-1]
        shared = np.r_[again, False] | np.r_[False, again]
        hashes, owners = hashes[shared], owners[shared]
        # the same set sent by several tasks is one set
        order = np.lexsort((keys[owners], hashes))
        hashes, owners = hashes[order], owners[order]
        one = np.r_[True, (hashes[1:] != hashes[:-1]) | (keys[owners][1:] != keys[owners][:-1])][: len(hashes)]
        hashes, owners = hashes[one], owners[one]
        begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
        count = np.diff(np.r_[begins, len(hashes)])
        many = np.repeat(count, count)
        hashes, owners, many = hashes[many > 1], owners[many > 1], many[many > 1]
        key = keys[owners]
        order = np.argsort(key, kind="stable")
        key, hashes, many, size = key[order], hashes[order], many[order], sizes[owners][order]
        part = ((key >> _TOP) * np.uint64(rows)) >> _TOP
        edges = np.searchsorted(part, np.arange(rows + 1, dtype=np.uint64))
        out = [(b, edges[b], edges[b + 1]) for b in np.flatnonzero(np.diff(edges))]
        return pa.table({
            "part": pa.array([b for b, _, _ in out], pa.int32()),
            "keys": pa.array([key[a:z].tobytes() for _, a, z in out], pa.binary()),
            "sizes": pa.array([size[a:z].astype(np.uint32).tobytes() for _, a, z in out], pa.binary()),
            "hashes": pa.array([hashes[a:z].tobytes() for _, a, z in out], pa.binary()),
            "counts": pa.array([np.minimum(many[a:z], 0xFFFF).astype(np.uint16).tobytes() for _, a, z in out], pa.binary())})
    return share


def _candidates(percent: int):
    """Sets that share enough shingles to have a partner, with their rarest shared shingles.

    With s of n shingles shared and a partner needing ceil(percent * n / 100) of them, any
    partner has one of the s - needed + 1 rarest.
    """
    def select(table: pa.Table) -> pa.Table:
        key, size = _joined(table["keys"], np.uint64), _joined(table["sizes"], np.uint32).astype(np.int64)
        hashes, many = _joined(table["hashes"], np.uint64), _joined(table["counts"], np.uint16)
        order = np.lexsort((hashes, many, key))
        key, size, hashes = key[order], size[order], hashes[order]
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        shared = np.diff(np.r_[begins, len(key)])
        needed = -(-percent * size[begins] // 100)
        kept = np.flatnonzero(shared >= needed)
        begins, shared, needed = begins[kept], shared[kept], needed[kept]
        rare = shared - needed + 1
        return pa.table({
            "set_key": pa.array(key[begins].view(np.int64)), "size": pa.array(size[begins]),
            "shingles": packed(pa.binary(), hashes[ranges(begins, shared)], offsets_of(shared)),
            "rare": pa.ListArray.from_arrays(pa.array(offsets_of(rare).astype(np.int32)),
                                             pa.array(hashes[ranges(begins, rare)].view(np.int64)))})
    return select


def link_sets(sizes: np.ndarray, shingles: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a block that are connected by similar pairs.

    Row by row of the product: a set's overlap with every set not yet reached is counted
    from the columns of its shingles; pairs under the bound that their sizes set are
    discarded, the rest are reached and leave the matrix.  So a group of near copies
    costs about one pass over it, not one per member.
    """
    lengths = np.array([len(s) for s in shingles])
    columns, rows = np.concatenate(shingles), np.repeat(np.arange(len(shingles)), lengths)
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    waiting, left = np.ones(len(shingles), bool), len(shingles)
    links, queue, compacted = [], [], left
    for seed in np.argsort(-sizes, kind="stable"):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        left -= 1
        queue.append(int(seed))
        while queue and left:
            if left < 0.7 * compacted:
                keep = waiting[rows]
                columns, rows, compacted = columns[keep], rows[keep], left
            row = queue.pop()
            begin = np.searchsorted(columns, shingles[row], "left")
            count = np.searchsorted(columns, shingles[row], "right") - begin
            overlap = np.bincount(rows[ranges(begin, count)], minlength=len(shingles))
            near = np.flatnonzero(waiting & ((100 + percent) * overlap >= percent * (sizes + sizes[row])))
            waiting[near] = False
            left -= len(near)
            links += [(row, int(other)) for other in near]
            queue += near.tolist()
        queue.clear()
    return links


def _link_block(percent: int):
    def link(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        sets = [np.sort(np.frombuffer(v, np.uint64)) for v in table["shingles"].to_pylist()]
        pairs = np.array(link_sets(table["size"].to_numpy(), sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"left": pa.array(keys[pairs[:, 0]]), "right": pa.array(keys[pairs[:, 1]])})
    return link


def similar_sets(docs: DataFrame, shingles: int, words: int = SHINGLE_WORDS,
                 percent: int = MIN_PERCENT) -> DataFrame:
    """Links (``left``, ``right``) between set keys that connect all similar, different sets.

    ``shingles``, the number of shingles of all texts, sets how many blocks the matrix is cut into.
    """
    ship_package(docs.sparkSession)
    blocks = shingles // COLUMN_SHINGLES + 1
    columns = _column_blocks(docs, words, blocks).groupBy("block").applyInArrow(
        _shared_columns(blocks), "part int, keys binary, sizes binary, hashes binary, counts binary")
    found = written(columns.groupBy("part").applyInArrow(
        _candidates(percent), "set_key long, size long, shingles binary, rare array<long>"), "candidates")

    # Sets that share a rare shingle may be similar; what is not connected that way is not.
    rare = found.select("set_key", F.explode("rare").alias("shingle"))
    lowest = rare.groupBy("shingle").agg(F.min("set_key").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(rare.join(lowest, "shingle").select("set_key", "lowest").distinct(),
                                  "set_key", "lowest")
    members = found.select("set_key", "size", "shingles").join(
        groups.select(F.col("node").alias("set_key"), F.col("component").alias("group")), "set_key")
    # A large group is cut into blocks of rows, and every two blocks meet in one task.
    weight = F.sum(F.length("shingles") / 8)
    cuts = members.groupBy("group").agg(F.ceil(weight / BLOCK_SHINGLES).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("cuts")).cast("int")
    other = F.explode(F.when(F.col("cuts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("cuts") - 1), F.col("own"))))
    met = (members.join(cuts, "group").withColumn("own", own).withColumn("other", other)
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    return met.select("group", "low", "high", "set_key", "size", "shingles").groupBy("group", "low", "high").applyInArrow(
        _link_block(percent), "left long, right long")


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents connected by similar texts.

    A text's set holds its distinct shingles of ``words`` lower-cased (A-Z) words; a text
    with fewer words has its whole word sequence as one shingle, and one without words an
    empty set, which is linked with nothing.  Two documents are linked if their sets share
    at least ``percent`` % of their union.  Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links, one row per row of
    ``docs``.  Nulls count as empty texts; columns other than ``doc_id`` and ``text`` are
    ignored.  The product runs on distinct sets, so copies cost nothing beyond their key.
    """
    sizes = written(_set_sizes(docs, words), "set-sizes")
    links = similar_sets(docs, sizes.agg(F.sum("n_shingles")).first()[0] or 0, words, percent)
    groups = connected_components(links, "left", "right")
    lowest = sizes.where("set_key != 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    lowest = written(lowest.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                     .withColumn("component", F.coalesce("component", "set_key")), "first-documents")
    # Only sets in a group of several, or of several documents, need their smallest document looked up.
    smallest = lowest.groupBy("component").agg(F.min("first").alias("component_id"))
    named = lowest.join(smallest, "component").select("set_key", "component_id")
    return sizes.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by similar text."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
