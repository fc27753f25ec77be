"""Secrets in texts, told from examples by how far they have spread.

Fixed patterns find assignments, access keys and long hexadecimal strings.  Other strings
that look like credentials are only judged with the whole corpus in view: one that stands
in few repositories of one or two owners is taken for a live secret, one that many owners
or many repositories copy is an example.  Both are reported, each under its own kind.
All work is done by built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchframe.llm.components import written


class Kind(NamedTuple):
    """A pattern, the group whose length counts, and the fewest characters it needs."""

    name: str
    pattern: str
    group: int
    least: int


#: Always reported, in the order in which spans that start together are listed.
FIXED_KINDS = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)

#: Looks like a credential: a long unbroken string with capitals, small letters and digits.
CREDENTIAL = Kind(
    "credential", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])"
    r"[A-Za-z0-9+/_-]{20,}", 0, 20)

#: A credential found with more owners, or in more repositories, is an example that people
#: copy.  Two owners may still share a live one, when a document was copied between them.
MAX_OWNERS = 2
MAX_REPOSITORIES = 10

#: What a redacted secret is replaced by.
REDACTED = "[secret]"

#: Kinds of credentials: those that look live, and those that look like copied examples.
LIVE, EXAMPLE = "live", "example"

#: Numbers added up together; keeps the sums of many from being copied again and again.
BLOCK = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _sums(numbers: Column) -> Column:
    """The sums of the first none, one, two... of a short array."""
    return F.aggregate(numbers, F.array(F.lit(0).cast("bigint")),
                       lambda found, n: F.array_append(found, F.element_at(found, -1) + n))


def running_totals(numbers: Column) -> Column:
    """The sums of the first one, two, three... of an array of whole numbers, for arrays of any length."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(numbers) - 1, F.lit(0)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda at: _sums(F.slice(numbers, at + 1, F.lit(BLOCK))))
    return _with(blocks, lambda own: _with(
        _sums(F.transform(own, lambda block: F.element_at(block, -1))), lambda before: F.flatten(F.transform(
            own, lambda block, i: _with(before[i], lambda add: F.transform(
                F.slice(block, F.lit(2), F.size(block)), lambda n: n + add))))))


def find_spans(text: Column, kind: Kind, rank: int) -> Column:
    """All leftmost, non-overlapping matches of a pattern, with their places in characters.

    The text between matches and the matches themselves alternate, so a running sum of
    their lengths gives every start.  Matches that are too short are dropped afterwards.
    """
    def spans(matches: Column) -> Column:
        between = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(matches))
        sizes = F.zip_with(between, matches, lambda gap, match: (F.length(gap) + F.length(match)).cast("bigint"))
        measured = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
        parts = F.arrays_zip(matches.alias("match"), measured.alias("measured"),
                             _with(sizes, running_totals).alias("end"))
        kept = F.filter(parts, lambda part: F.length(part["measured"]) >= kind.least)
        return F.transform(kept, lambda part: F.struct(
            (part["end"] - F.length(part["match"])).cast("int").alias("start"), F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"), part["end"].cast("int").alias("end"), part["match"].alias("value")))

    found = _with(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), spans)
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array())


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, keep: list[str], owner: str = "source", repository: str = "doc_id",
                 max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Find the secrets of every whole ``text``.

    Returns the ``keep`` columns, ``fixed`` (spans of the fixed patterns) and ``spans``
    (those and all credentials), both ordered by start and then kind.  A credential is
    ``live`` if at most ``max_owners`` owners use it, in at most ``max_repositories`` of
    their repositories, else an ``example``.  One that overlaps a fixed span is not
    reported again.  Owners and repositories are counted over the whole corpus, per hash of
    the credential; all rows without an owner count as one.  A null text has no spans;
    repeated rows have the same ones.  Texts may be long and hold any number of matches.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = F.array_sort(F.concat(*(find_spans(text, kind, i) for i, kind in enumerate(FIXED_KINDS))))

    def apart(span: Column) -> Column:
        return ~F.exists("fixed", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))

    columns = {name: f"kept {i}" for i, name in enumerate(keep)}
    source = docs.select(*(F.col(k).alias(v) for k, v in columns.items()), F.col(owner).cast("string").alias("owner"),
                         F.col(repository).cast("string").alias("repository"), fixed.alias("fixed"),
                         find_spans(text, CREDENTIAL, len(FIXED_KINDS)).alias("credentials"))
    found = written(source.withColumn("credentials", F.filter("credentials", apart))
                    .withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    uses = found.where(F.size("credentials") > 0).select(
        "row", "repository", F.coalesce("owner", F.lit("")).alias("owner"), F.explode("credentials").alias("span"))
    uses = uses.withColumn("hash", F.sha2(F.col("span.value"), 256))
    # Counted in steps, so that a string copied into a third of all texts is spread by repository first.
    spread = (uses.select("hash", "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = F.col("span").withField("kind", F.when(few, LIVE).otherwise(EXAMPLE))
    owned = uses.join(spread, "hash").groupBy("row").agg(F.collect_list(judged).alias("owned"))
    spans = F.when(F.col("owned").isNull(), F.col("fixed")).otherwise(F.array_sort(F.concat("fixed", "owned")))
    return found.join(owned, "row", "left").select(
        *(F.col(v).alias(k) for k, v in columns.items()), "fixed", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``REDACTED``; overlapping spans are replaced as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = span["start"] >= state["at"]
        out = F.when(fresh, F.concat(state["out"], gap, F.lit(REDACTED))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    clean = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, clean).otherwise(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the secrets of all documents; one row per document, spans as text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = scan_secrets(docs, ["doc_id"])
    kinds = F.transform("fixed", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind.name))).cast("long").alias(f"n_{kind.name}")
              for kind in FIXED_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("fixed")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
