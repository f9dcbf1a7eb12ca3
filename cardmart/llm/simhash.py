"""SimHash fingerprints of documents, and all fingerprints within a Hamming radius.

A text's terms are its pairs of adjacent words (runs of characters other than ASCII
white space, lower-cased); a pair weighs more the longer it is, since long words
say more about a text than the articles and particles every text shares.  Each term's
64-bit hash votes with its weight on the sign of every bit.

Everything is built from DataFrame functions.  Votes are summed in packed counters:
one 64-bit sum holds four 16-bit counters, and a text's terms are summed in slices
short enough for the topmost counter to stay clear of the sign bit.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmart.session import save_table

BITS = 64
LANES = 16
LANE_MASK = 0x0001000100010001
SLICE_TERMS = 4096
MOST_WEIGHT = 7
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def terms(text: Column) -> Column:
    """The text's terms in order, as an array of (first, second) words; a single word is a term by itself."""
    words = F.split(F.trim(F.lower(text), F.lit(" \t\n\v\f\r")), WHITE_SPACE)
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.arrays_zip(words.alias("first"), following.alias("second"))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """The fingerprint (long) of each row's text, by ``keys``, which must tell the rows apart.

    A bit is set if the terms that vote for it weigh more than those against
    it.  A NULL text, and one without words, has fingerprint 0.
    """
    listed = texts.select(*keys, F.posexplode_outer(terms(F.col(text))).alias("at", "term"))
    first, second = F.col("term.first"), F.col("term.second")
    length = F.octet_length(first) + F.coalesce(F.octet_length(second), F.lit(0))
    weight = F.when(F.coalesce(first, F.lit("")) == "", 0).otherwise(F.least(F.greatest(length - 4, F.lit(1)), F.lit(MOST_WEIGHT)))
    hashed = listed.select(*keys, (F.col("at") / SLICE_TERMS).cast("int").alias("slice"),
                           F.xxhash64(first, second).alias("hash"), weight.cast("long").alias("weight"))
    lanes = [F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(LANE_MASK)) * F.col("weight")).alias(f"lane{i}")
             for i in range(LANES)]
    slices = hashed.groupBy(*keys, "slice").agg(F.sum("weight").alias("weight"), *lanes)
    votes = [F.sum(F.shiftrightunsigned(f"lane{bit % LANES}", 16 * (bit // LANES)).bitwiseAND(F.lit(0xFFFF)))
             .alias(f"bit{bit}") for bit in range(BITS)]
    voted = slices.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes)
    fingerprint = F.lit(0).cast("long")
    for bit in range(BITS):
        fingerprint = fingerprint.bitwiseOR(F.when(2 * F.col(f"bit{bit}") > F.col("weight"),
                                                   F.shiftleft(F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long")))
    return voted.select(*keys, fingerprint.alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All (query, fingerprint, distance) pairs that differ in at most ``radius`` bits.

    Both inputs have one column ``fingerprint`` (long); repeats count once.
    The bits are cut into ``blocks`` blocks.  Two fingerprints within the radius
    agree on all bits of at least ``blocks - radius`` blocks, so one table per
    choice of that many blocks, with these bits as the key, finds every pair.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1] - edges[i]) - 1) << edges[i] for i in kept)
             for kept in combinations(range(blocks), blocks - radius)]
    signed = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]

    def tables(side: DataFrame, name: str) -> DataFrame:
        keyed = side.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(mask)) for mask in signed])
        return keyed.select(name, F.posexplode(keys).alias("table", "key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "key"])
            .select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct())


def in_ranges(documents: DataFrame, ranges: int = 256) -> DataFrame:
    """``documents`` with columns part, place and guard: their order by doc_id, cut into ranges of ids.

    Each range ends with copies, marked ``guard``, of the rows that follow its
    last one (after the last range: the first rows), so every document's
    successor stands in its own range and no task needs the whole order.
    Rows without a doc_id come first; rows of one doc_id are ordered by text.
    """
    sort_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    spread = F.percentile_approx(sort_id, [i / ranges for i in range(ranges)], 100 * ranges)
    lowest, starts = documents.agg(F.min(sort_id), spread).head()
    starts = sorted({lowest, *(starts or [])} - {None})
    start = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(start, lambda s: s <= sort_id)) - 1
    places = F.array(F.struct(own.alias("part"), F.lit(False).alias("guard")),
                     F.struct(F.when(own == 0, len(starts) - 1).otherwise(own - 1).alias("part"), F.lit(True).alias("guard")))
    placed = documents.select("*", F.inline(F.when(F.array_contains(start, sort_id), places)
                                            .otherwise(F.slice(places, 1, 1))))
    order = Window.partitionBy("part").orderBy("guard", sort_id, "text")
    return placed.withColumn("place", F.row_number().over(order))


def compare_with_edits(documents: DataFrame, radius: int = 3) -> DataFrame:
    """How far the fingerprint of every document follows an edit, against that of an unrelated text.

    The edited text has the last quarter of the document's characters replaced
    by the first as many of the next document's.  Returns one row per row of
    ``documents``: doc_id, n_chars, edited_sha256, both fingerprints in
    hexadecimal, near_edited and near_next (likeness to the edited text's and
    to the next document's fingerprint), and n_near: for each hundredth id, the
    number of documents within ``radius`` bits of it, itself included.  NULL
    texts count as empty.
    """
    texts = in_ranges(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    by_place = Window.partitionBy("part").orderBy("place")
    length = F.char_length("text")
    replaced = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - replaced),
                      F.substring(F.coalesce(F.lead("text").over(by_place), F.lit("")), F.lit(1), replaced))
    both = (texts.withColumn("edited", edited)
            .select("part", "place", "guard", "doc_id", length.cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"),
                    F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                                      F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
            .select("*", "version.*").drop("version"))
    keys = ["part", "place", "guard", "doc_id", "n_chars", "edited_sha256"]
    marked = fingerprints(both, [*keys, "is_edited"], "text")
    paired = marked.groupBy(*keys).agg(F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
                                       F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited"))
    rows = save_table(paired.withColumn("next", F.lead("own").over(by_place)).where(~F.col("guard")), "fingerprints")

    every_hundredth = rows.where(F.col("doc_id") % 100 == 0).select(F.col("own").alias("fingerprint"))
    sizes = rows.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("n"))
    near = (within_radius(every_hundredth, sizes.select("fingerprint"), radius).join(sizes, "fingerprint")
            .groupBy(F.col("query").alias("own")).agg(F.sum("n").alias("n")))
    as_text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return (rows.join(near, "own", "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"),
                    as_text("edited").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next"),
                    F.when(F.col("doc_id") % 100 == 0, F.col("n")).alias("n_near")))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
