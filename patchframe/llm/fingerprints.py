"""I-Match fingerprints of documents, from randomised subsets of a corpus lexicon.

The lexicon keeps terms whose inverse document frequency lies in a band: common enough
to be stable, rare enough to say something.  A text is reduced to its distinct terms in
the lexicon; each of several random subsets of the lexicon gives one hash of the terms
that fall into it.  All work is done by built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchframe.llm.components import written

#: Shares of all texts that a lexicon term occurs in.  The lower one bounds the lexicon:
#: it has at most (distinct terms of an average text) / (lower share) entries.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.02

#: A term in so few texts is never too common, however small the corpus.
FEW_TEXTS = 10

#: Copies and near copies of one text count together as at most this share of all texts:
#: enough for its words to enter the lexicon, too little to push them out of it.
COPIES_SHARE = 0.001

#: Signatures of a text, the lowest hashes of its runs of three words; near copies share most.
SIGNATURES = 4

#: Subsets of each density; a subset of density 1/d keeps about every d-th lexicon term.
SUBSETS = 8
DENSITIES = (4, 16, 64, 256)

_OWN = ""  # stands for the text itself among its terms


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _terms(text: Column) -> Column:
    """The distinct words of a text, in lower case, and the mark for the text itself."""
    return F.array_distinct(F.array_append(_words(text), _OWN))


def _weighed(texts: DataFrame) -> DataFrame:
    """The ``words`` of every text and its ``weight``, below 1 in large groups of copies.

    A text's group is as large as the second most common of its signatures, so one common
    passage does not make copies of texts that differ otherwise.  Only groups above
    ``COPIES_SHARE`` are looked up, and there are at most ``SIGNATURES / COPIES_SHARE``.
    """
    words = texts.select(_words(F.col("text")).alias("words"))
    size = F.size("words")
    runs = F.transform(F.arrays_zip("words", F.slice("words", 2, size).alias("b"), F.slice("words", 3, size).alias("c")),
                       lambda run: F.xxhash64(run))
    hashed = words.select("words", runs.alias("runs"))

    def lowest(k: int) -> Column:
        return F.array_min(F.transform("runs", lambda run: F.xxhash64(F.lit(k), run))).alias(f"signature {k}")

    signed = hashed.select("words", *map(lowest, range(SIGNATURES)))
    most = max(2.0, COPIES_SHARE * texts.count())
    groups = written(signed.select(F.explode(F.array(*signed.columns[1:])).alias("signature"))
                     .groupBy("signature").agg(F.count("*").alias("n")).where(F.col("n") > most), "copies")
    for k in range(SIGNATURES):
        own = groups.select(F.col("signature").alias(f"signature {k}"), F.col("n").alias(f"n {k}"))
        signed = signed.join(F.broadcast(own), f"signature {k}", "left")
    sizes = F.array(*(F.coalesce(f"n {k}", F.lit(0)) for k in range(SIGNATURES)))
    second = F.sort_array(sizes, asc=False)[1]
    return signed.select("words", F.when(second > most, most / second).otherwise(1.0).alias("weight"))


def build_lexicon(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Hashes (``term``) of the words within the frequency band, over all texts.

    Large groups of copies and near copies are weighed down.  Terms of a single text are left
    out, so a corpus of one text, or of texts without a common word, has an empty lexicon.
    """
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))
    words = _weighed(texts).select("weight", F.explode(F.array_distinct(F.array_append("words", _OWN))).alias("word"))
    counts = words.groupBy(F.xxhash64("word").alias("term")).agg(F.sum("weight").alias("texts"))
    counts = written(counts.where(F.col("texts") > 1), "term-counts")
    total = counts.where(F.col("term") == F.xxhash64(F.lit(_OWN))).agg(F.max("texts")).first()[0] or 0
    return counts.where(F.col("texts").between(LEAST_SHARE * total, max(MOST_SHARE * total, FEW_TEXTS))).select("term")


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """Fingerprint every whole text.

    Returns the ``keep`` columns and ``fingerprint``: a hash of all lexicon terms of the
    text, then one per subset, joined by dots and blank where no term falls into it.
    Combining the hashes of distinct terms by exclusive or gives what hashing their sorted
    list would give, one value per set of terms, without gathering the terms of a long
    text.  A text without lexicon terms is fingerprinted by its own hash alone.  Equal
    texts have equal fingerprints; a null text counts as empty; rows are never merged.
    """
    own = F.xxhash64(F.lit(_OWN))
    text = F.coalesce(text_column, F.lit(""))
    columns = {name: f"kept {i}" for i, name in enumerate(keep)}
    rows = texts.select(*(F.col(k).alias(v) for k, v in columns.items()), text.alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    rows = rows.select(*columns.values(), "row", F.xxhash64("text").alias("text hash"),
                       F.explode(_terms(F.col("text"))).alias("word"))
    known = lexicon.unionByName(texts.sparkSession.range(1).select(own.alias("term")))
    found = rows.withColumn("term", F.xxhash64("word")).join(F.broadcast(known), "term")
    is_term = F.col("term") != own
    hashes = [F.bit_xor(F.when(is_term, F.xxhash64(F.lit(-1), "term"))).alias("all")]
    for density in DENSITIES:
        for k in range(SUBSETS):
            drawn = F.xxhash64(F.lit(k), "term")
            member = is_term & (drawn.bitwiseAND(F.lit(density - 1)) == 0)
            hashes.append(F.bit_xor(F.when(member, drawn)).alias(f"{density} {k}"))
    sets = found.groupBy("row", "text hash", *columns.values()).agg(*hashes)
    digits = [F.coalesce(F.substring(F.lpad(F.hex(F.col(f"{d} {k}")), 16, "0"), 1, 8), F.lit(""))
              for d in DENSITIES for k in range(SUBSETS)]
    value = F.when(F.col("all").isNull(), F.concat(F.lit("text-"), F.hex("text hash"))).otherwise(
        F.concat_ws(".", F.hex("all"), *digits))
    return sets.select(*(F.col(v).alias(k) for k, v in columns.items()), F.lower(value).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal).

    Within subsets of one density, the share that hold the same terms among those that
    hold any; the density that suits the texts' lengths gives the largest share.
    """
    same = F.zip_with(F.split(left, r"\."), F.split(right, r"\."), lambda a, b: F.when(
        (F.coalesce(a, F.lit("")) != "") | (F.coalesce(b, F.lit("")) != ""), F.coalesce(a == b, F.lit(False))))
    shares = []
    for i in range(len(DENSITIES)):
        part = F.slice(same, 2 + i * SUBSETS, SUBSETS)
        shares.append(F.size(F.filter(part, lambda x: x)) / (F.size(F.filter(part, lambda x: x.isNotNull())) + 1))
    return F.when(left == right, 1.0).otherwise(F.greatest(*shares))
