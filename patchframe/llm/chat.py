"""Conversations as training sequences that share their common beginnings.

Conversations that start with the same turns form a prefix tree.  Each turn of the tree
is written once, in depth-first order, with the position its tokens have in their
conversation and the intervals of earlier tokens they may attend to.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchframe.llm.bpe import default_vocabulary, load_bpe
from patchframe.llm.components import written
from patchframe.llm.flat import offsets_of, text_chunks
from patchframe.session import ship_package

#: A turn is ``<turn role>``, a line break, its text, a line break, ``</turn>`` and a line break.
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n((?:[^\\<]|\\.|<(?!/?turn))*)\n</turn>\n", re.DOTALL)

#: The role whose texts are learned from.
LEARNED_ROLE = "assistant"


def escape(text: str, control: str) -> str:
    """Put a backslash before every backslash and control string, so that markup stays unique."""
    return re.sub(rf"\\|{control}", lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    """The text that was escaped."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A formatted turn as the markup before its text, the escaped text, and the markup after it."""
    return f"<turn {escape(role, '>')}>\n", escape(text, "<(?=/?turn)"), "\n</turn>\n"


def _encode_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` of each formatted turn and where its text begins and ends among them."""
    ship_package(turns.sparkSession)
    fields = [T.StructField("ids", T.BinaryType()), T.StructField("text_start", T.LongType()),
              T.StructField("text_end", T.LongType())]
    schema = T.StructType([*turns.schema.fields, *fields])

    def run(batches):
        encoder = load_bpe(vocabulary)
        for batch in batches:
            parts = [turn_parts(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            flat = pa.array([p for parts_of in parts for p in parts_of], pa.string())
            ids, sizes = [], []
            for _, _, data, offsets in text_chunks(flat):
                found, at = encoder.encode(data, offsets)
                ids.append(found)
                sizes.append(np.diff(at))
            sizes = np.concatenate([np.zeros(0, np.int64), *sizes]).reshape(-1, 3)
            raw = np.concatenate([np.zeros(0, np.int32), *ids]).astype("<u4").tobytes()
            at = (offsets_of(sizes.sum(axis=1)) * 4).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([raw[a:b] for a, b in zip(at, at[1:])], pa.binary()),
                 pa.array(sizes[:, 0]), pa.array(sizes[:, 0] + sizes[:, 1])], names=schema.names)

    return turns.mapInArrow(run, schema)


def format_conversations(turns: DataFrame, vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as a prefix tree.

    Returns two tables.  *Segments* has one row per different beginning: ``node``,
    ``tree`` (its first turn), ``ids`` (little-endian unsigned 32-bit), ``learn_start`` and
    ``learn_end`` (the tokens under the loss mask, none unless the assistant speaks),
    ``start`` (the place of its first token in the tree's depth-first order),
    ``position`` (its position id, the number of tokens before it in its conversation), and
    ``attends``, the intervals of earlier tokens in the tree that all its tokens see; within
    the segment attention is causal.  *Paths* lists each conversation's nodes by ``place``.

    Turns are ordered by ``turn``, then role and text; nulls count as empty and come first;
    repeated rows are repeated turns.  Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    encoded = _encode_turns(turns, vocabulary or default_vocabulary())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = encoded.withColumn("place", F.row_number().over(order)).withColumn(
        "size", F.expr("length(ids) DIV 4"))
    # A beginning is named by all turns up to its last: a running sum over their placed hashes.
    names = [F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far) for seed in (1, 2)]
    placed = written(placed.withColumn("node", F.concat_ws("-", *(F.hex(n) for n in names), "place"))
                     .withColumn("position", F.sum("size").over(so_far) - F.col("size")).drop("text"), "turns")

    # Depth-first order: sort the different conversations by their nodes; each node is
    # written where the first conversation that passes it comes.
    lists = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("path"))
    lists = lists.withColumn("path", F.col("path.node"))
    ranks = written(lists.groupBy("path").agg(F.min("conv_id").alias("conv_id")).orderBy("path")
                    .select("conv_id", F.col("path")[0].alias("tree"), F.monotonically_increasing_id().alias("rank")),
                    "ranks")
    passing = placed.select("conv_id", "node", "place", "size").join(ranks, "conv_id")
    owners = passing.groupBy("node").agg(F.min("rank").alias("owner"))
    passing = passing.join(owners, "node")
    own = passing.where(F.col("owner") == F.col("rank"))
    added = written(own.groupBy("tree", "rank").agg(F.sum("size").alias("added"))
                    .withColumn("block", F.shiftright("rank", 33)), "added")
    # Running totals in two levels, so one common first turn is not summed up in one task.
    totals = added.groupBy("tree", "block").agg(F.sum("added").alias("total"))
    earlier = Window.partitionBy("tree").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("tree", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("tree", "block").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    begins = added.withColumn("in_block", F.coalesce(F.sum("added").over(within), F.lit(0))).join(
        totals, ["tree", "block"]).select(F.col("rank").alias("owner"), (F.col("before") + F.col("in_block")).alias("begin"))

    run = Window.partitionBy("rank", "owner").orderBy("place")
    path = Window.partitionBy("rank").orderBy("place")
    owned = Window.partitionBy("owner").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(own.withColumn("before", F.coalesce(F.sum("size").over(owned), F.lit(0))).join(begins, "owner")
                     .select("node", (F.col("begin") + F.col("before")).alias("start")), "starts")
    walked = passing.join(starts, "node").withColumn("run_start", F.first("start").over(run)).withColumn(
        "run_end", F.when(F.lead("owner").over(path) != F.col("owner"), F.col("start") + F.col("size")))
    finished = F.collect_list(F.when(F.col("run_end").isNotNull(), F.struct(
        F.col("run_start").alias("start"), F.col("run_end").alias("end")))).over(
        path.rowsBetween(Window.unboundedPreceding, -1))
    current = F.when(F.col("start") > F.col("run_start"), F.array(F.struct(
        F.col("run_start").alias("start"), F.col("start").alias("end"))))
    seen = walked.withColumn("finished", finished).where(F.col("owner") == F.col("rank")).select(
        "conv_id", "place", "tree", "start", F.when(current.isNull(), F.col("finished")).otherwise(
            F.concat("finished", current)).alias("attends"))
    learned = F.col("role") == LEARNED_ROLE
    segments = placed.join(seen, ["conv_id", "place"]).select(
        "node", "tree", "ids", F.when(learned, F.col("text_start")).otherwise(0).alias("learn_start"),
        F.when(learned, F.col("text_end")).otherwise(0).alias("learn_end"), "start", "position", "attends")
    return segments, placed.select("conv_id", "place", "node")


def read_conversations(segments: DataFrame, paths: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Read every conversation back from its segments' tokens.

    Returns ``conv_id``, ``turns`` (role and text of each), ``learned`` (the texts under the
    loss mask, joined) and ``formatted`` (the whole formatted conversation).
    """
    path = vocabulary or default_vocabulary()
    ship_package(segments.sparkSession)
    joined = paths.join(segments.select("node", "ids", "learn_start", "learn_end"), "node").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "ids", "learn_start", "learn_end"))).alias("parts"))
    schema = T.StructType([joined.schema["conv_id"], *T.StructType.fromDDL(
        "turns array<struct<role:string,text:string>>, learned string, formatted string")])

    def run(batches):
        decoder = load_bpe(path)

        def text(ids: np.ndarray) -> str:
            return decoder.decode(ids, np.array([0, len(ids)]))[0].tobytes().decode()

        for batch in batches:
            out = []
            for conv_id, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = [np.frombuffer(p["ids"], "<u4") for p in parts]
                formatted = text(np.concatenate(ids))
                learned = [unescape(text(i[p["learn_start"]: p["learn_end"]])) for i, p in zip(ids, parts)]
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(formatted)]
                out.append({"conv_id": conv_id, "turns": turns, "learned": "".join(learned), "formatted": formatted})
            if out:
                yield from pa.Table.from_pylist(out, schema=_arrow(batch.schema.field(0))).to_batches()

    return joined.mapInArrow(run, schema)


def _arrow(id_field: pa.Field) -> pa.Schema:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.schema([id_field, ("turns", pa.list_(turn)), ("learned", pa.string()), ("formatted", pa.string())])
