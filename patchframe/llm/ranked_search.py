"""The best documents for each of many text queries, by a BM25 score in whole numbers.

Every task turns its documents into inverted lists sorted by impact, a run of bounded size
at a time, and reads them with the "no random access" algorithm (NRA; Fagin, Lotem and
Naor, 2001): lists are read from the top, all lists of a query together, and every document
met has a lower score (what was read) and an upper one (plus the next impact of each list
it was not met in).  Reading goes on until no other document can enter the best, and those
that may be among them have equal bounds.  A task's best so far carry over to its next run,
so later runs mostly need the tops of the lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchframe.llm.decontamination import WORD
from patchframe.llm.flat import LOWER, hash_spans, offsets_of, ranges, text_chunks, word_spans
from patchframe.session import ship_package

#: Documents returned per query.
BEST = 50

#: About the most bytes of query texts answered in one pass over the documents; bounds what is broadcast.
PASS_BYTES = 1 << 20

#: List entries of one run of documents; bounds the memory of a task.
RUN_ENTRIES = 1 << 20

#: Entries first read from every list; each later round reads twice as many.
FIRST_READ = 32


class Queries:
    """The distinct terms of some queries, and which of them each query has."""

    def __init__(self, texts: list[str]):
        data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
        hashes, first = term_hashes(data, offsets_of(np.array([len(t.encode()) + 1 for t in texts], np.int64)))
        self.hashes, own = np.unique(hashes, return_inverse=True)
        self.terms = [np.unique(own[a:z]) for a, z in zip(first, first[1:])]


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of the texts, in order, and each text's first term."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD)
    return hash_spans(data, starts, ends), first


def list_entries(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray):
    """Per text and query term in it: text, term and how often; and the number of all terms per text."""
    hashes, first = term_hashes(data, offsets)
    at = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    known = np.flatnonzero(terms[at] == hashes) if len(terms) else np.zeros(0, np.int64)
    text = np.searchsorted(first, known, "right") - 1
    pairs, often = np.unique(text * max(len(terms), 1) + at[known], return_counts=True)
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1), often, np.diff(first)


class ImpactLists:
    """Inverted lists of a run of documents, each with its highest impacts first."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        order = np.lexsort((-impact, term))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        self.at = offsets_of(np.bincount(term, minlength=terms))

    def best(self, terms: np.ndarray, found: tuple[np.ndarray, np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray]:
        """The scores and ids of the ``most`` best documents among ``found`` and this run."""
        begin, end = self.at[terms], self.at[terms + 1]
        begin, end = begin[end > begin], end[end > begin]
        lower = np.zeros(len(self.ids), np.int64)
        met = np.zeros((len(begin), len(self.ids)), bool)
        candidate, read, open_to_all = np.ones(len(self.ids), bool), FIRST_READ, True
        ending = len(self.impact) - 1
        while True:
            until = np.minimum(begin + read, end)
            entry, which = ranges(begin, until - begin), np.repeat(np.arange(len(begin)), until - begin)
            if not open_to_all:
                kept = candidate[self.doc[entry]]
                entry, which = entry[kept], which[kept]
            doc = self.doc[entry]
            np.add.at(lower, doc, self.impact[entry])
            met[which, doc] = True
            begin, read = until, 2 * read
            following = np.where(begin < end, self.impact[np.minimum(begin, ending)], 0) if len(begin) else begin
            rest = int(following.sum())
            # The score that a document must reach: the lowest of the best so far.
            scores = np.concatenate([found[0], lower[lower > 0]])
            bar = int(np.partition(scores, len(scores) - most)[len(scores) - most]) if len(scores) >= most else 1
            open_to_all = open_to_all and rest >= bar
            near = np.flatnonzero(candidate & (lower > 0) & (lower + rest >= bar))
            missing = rest - following @ met[:, near]
            near, missing = near[lower[near] + missing >= bar], missing[lower[near] + missing >= bar]
            if not open_to_all:
                candidate = np.zeros(len(self.ids), bool)
                candidate[near] = True
                if not missing.any():
                    break
        scores, ids = np.concatenate([found[0], lower[near]]), np.concatenate([found[1], self.ids[near]])
        order = np.lexsort((ids, -scores))[:most]
        return scores[order], ids[order]


def _statistics(docs: DataFrame, queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents per query term."""
    def count(batches):
        terms = queries.value.hashes
        found, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                _, term, _, lengths = list_entries(data, offsets, terms)
                found += np.bincount(term, minlength=len(terms))
                documents, length = documents + np.count_nonzero(lengths), length + int(lengths.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(terms))), pa.array(np.r_[documents, length, found])],
                                         names=["term", "n"])

    counts = dict(docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(t, 0) for t in range(len(queries.value.hashes))], np.int64)


def _search_pass(docs: DataFrame, texts: list[str], most: int) -> DataFrame:
    """Each task's best documents for each query: ``query``, ``id`` and ``score``."""
    queries = docs.sparkSession.sparkContext.broadcast(Queries(texts))
    documents, length, holding = _statistics(docs, queries)
    weight = np.floor(1000 * np.log((2.0 * documents + 2) / (2.0 * holding + 1))).astype(np.int64)

    def search(batches):
        own = queries.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in own.terms]
        run, entries, rows = [], 0, 0

        def finish():
            ids, doc, term, often, norm = (np.concatenate(part) for part in zip(*run))
            lists = ImpactLists(ids, doc, term, weight[term] * (1_000_000_000 * often // (1000 * often + 20 * norm[doc])),
                                len(own.hashes))
            for q, terms in enumerate(own.terms):
                best[q] = lists.best(terms, best[q], most)

        for batch in batches:
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                doc, term, often, lengths = list_entries(data, offsets, own.hashes)
                # Python's whole numbers: the product may pass 64 bits in a large collection.
                norm = (lengths.astype(object) * (50 * documents) // max(length, 1)).astype(np.int64) + 50
                run.append((batch.column("id").slice(begin, end - begin).to_numpy(), doc + rows, term, often, norm))
                entries, rows = entries + len(doc), rows + end - begin
                if entries >= RUN_ENTRIES or rows >= RUN_ENTRIES // 16:
                    finish()
                    run, entries, rows = [], 0, 0
        if run:
            finish()
        for q, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)],
                                             names=["query", "id", "score"])

    return docs.where(F.col("id").isNotNull()).mapInArrow(search, "query long, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = BEST, pass_bytes: int = PASS_BYTES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the ``most`` documents of highest score for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower case; each of
    an item's terms counts once.  Equal scores go by ascending id, and documents that share
    no term with the item are not listed.  A rare term weighs more, a repeated one adds less
    each time, and long documents score less.

    Null and empty texts have no terms: such documents are never found, and such items find
    nothing.  Documents without an id (a whole number) count in the statistics but are not
    listed; repeated rows are listed as often as they come.  An item row given twice is
    answered once.  Other columns are ignored, whatever their names.  Items of more than about
    ``pass_bytes`` are dealt into several passes over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // pass_bytes + 1
    answers = None
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                      f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        best = _search_pass(docs, [r.text for r in own], most).withColumn("rank", place).where(F.col("rank") <= most)
        best = best.join(F.broadcast(names), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score")
        answers = best if answers is None else answers.unionByName(best)
    return answers


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
