"""Near-duplicate documents by a MinHash LSH forest.

Every distinct shingle set gets ``HASHES`` MinHash values.  An order is a choice
of some of them as a sort key; in each of several sorted orders, neighbours whose
keys share a prefix of at least ``MIN_DEPTH`` values are candidates.  How deep the
shared prefix reaches adapts to the region: where many similar sets crowd, the
nearest neighbour shares a long prefix, and where few are alike a short one is
enough.  Candidates are confirmed on the full shingle sets.

Where more sets share a prefix than neighbours are compared, a set's place beside its
partner may be taken.  Such crowded regions are left to a second step: the sets that lie in
them in several orders are sorted again together with their shingles, and each is compared
exactly with hundreds of sets on both sides at once.  From how deep a prefix it has met
everyone follows the chance that a partner was missed; only sets for which that chance is not
small enough are sorted once more.  Rows are sorted by range, so a crowd of any size spreads
over many tasks, and rows grow with the number of sets, never with a crowd's square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.llm.shingles import hash_seeds, minhash, shingle_set
from cardmart.operators.links import connected_components
from cardmart.session import save_table

HASHES = 128
ORDERS = 16
# Enough orders to meet all but one in 10,000 partners of 0.75 when everyone is met who shares the first value.
LATER_ORDERS = 8
# Each set is compared with so many next ones in an order.
WINDOW = 3
# Partners of 0.75 share a prefix in at least so many orders, but for one pair in 20,000. If they did not
# meet, both were crowded in all of these.
CROWDED_ORDERS = 2
# The chance of having missed a partner of 0.75 at which a crowded set needs no more orders.
MISSED = 1e-4
# In a crowd, each set is compared with so many on both sides.
REACH = 512
# Shingles whose occurrences are counted at once when a crowd is compared.
COLUMNS = 4096
# Sets of which most neighbours are already linked to them never meet everyone; they are done when nothing new is linked.
QUIET_DRAWINGS = 2
# Bits in one of Spark's bitmaps.
BITMAP_BITS = 32768
KEY_VALUES = 8
MIN_DEPTH = 2
# Estimated similarity below which a pair is not compared in full; a pair of 0.75 is
# six standard deviations away from it.
LEAST_AGREEMENT = 0.5
DESCRIPTION = (T.StructType().add("n_shingles", T.LongType()).add("set_id", T.LongType())
               .add("signature", T.BinaryType()))


@F.pandas_udf(DESCRIPTION)
def describe_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Size, identity and MinHash values of each text's shingle set; no identity for an empty set."""
    seeds = hash_seeds(HASHES)
    for texts in batches:
        rows = []
        for text in texts:
            shingles = shingle_set(text)
            rows.append((len(shingles), xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63), minhash(shingles, seeds).tobytes())
                        if len(shingles) else (0, None, None))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"])


@F.pandas_udf(T.BinaryType())
def shingle_bytes(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(text).tobytes() for text in texts], dtype=object)


@F.pandas_udf(T.BinaryType())
def signature_of(shingles: pd.Series) -> pd.Series:
    """The MinHash values of stored shingle sets."""
    seeds = hash_seeds(HASHES)
    return pd.Series([minhash(np.frombuffer(row, np.uint64), seeds).tobytes() for row in shingles], dtype=object)


def possibly_in(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose hash in ``column`` is not among the one column of ``values``.

    Sixteen bits for each value tell which hashes occur, few enough to be sent to every task, so
    that a join after this moves few rows that find no partner.
    """
    slots = BITMAP_BITS * (1 + 16 * values.count() // BITMAP_BITS)
    value = F.pmod(F.col(values.columns[0]), F.lit(slots))
    bitmaps = (values.select(F.floor(value / BITMAP_BITS).alias("_part"), (value % BITMAP_BITS).alias("_bit"))
               .groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    slot = F.pmod(F.col(column), F.lit(slots))
    bit = slot % BITMAP_BITS
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bitmaps), F.floor(slot / BITMAP_BITS) == F.col("_part"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns))


def similar_sets(percent: int):
    """A column function: is 100 * intersection at least ``percent`` * union of two stored shingle sets?"""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        answers = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                answers.append(False)
                continue
            joined = np.concatenate([a, b])
            joined.sort(kind="stable")
            shared = int(np.count_nonzero(joined[1:] == joined[:-1]))
            answers.append(100 * shared >= percent * (len(joined) - shared))
        return pd.Series(answers, dtype=bool)

    return similar


def sort_keys(drawing: int) -> Column:
    """The signature's key in each sorted order.

    The first orders take the signature's values in turn, each value once, which Spark does
    without Python for all sets; later drawings pick values at random.
    """
    if drawing == 0:
        width = 4 * KEY_VALUES
        return F.array(*[F.substring("signature", order * width + 1, width) for order in range(ORDERS)])
    picks = np.stack([np.random.default_rng([drawing, order]).permutation(HASHES)[:KEY_VALUES]
                      for order in range(LATER_ORDERS)])

    @F.pandas_udf("array<binary>")
    def keys(signatures: pd.Series) -> pd.Series:
        return pd.Series([[key.tobytes() for key in np.frombuffer(signature, np.uint32)[picks]]
                          for signature in signatures])

    return keys("signature")


@F.pandas_udf(T.BinaryType())
def sketch(signatures: pd.Series) -> pd.Series:
    """Four bits of every MinHash value, two values a byte: enough to estimate a similarity."""
    nibbles = [np.frombuffer(signature, np.uint32).astype(np.uint8) & 15 for signature in signatures]
    return pd.Series([(own[::2] << 4 | own[1::2]).tobytes() for own in nibbles], dtype=object)


def agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The estimated share of equal MinHash values of sketches, row by row; one in 16 unequal values looks equal."""
    differing = left ^ right
    equal = ((differing & 15) == 0).mean(axis=1) / 2 + ((differing >> 4) == 0).mean(axis=1) / 2
    return (equal - 1 / 16) * 16 / 15


def with_tail(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The batches of a sorted partition, each after the last ``size`` rows before it."""
    tail = None
    for rows in batches:
        rows = rows if tail is None else pd.concat([tail, rows], ignore_index=True)
        yield rows
        tail = rows.iloc[-size:]


def ordered_pairs(sets: np.ndarray, first: np.ndarray, second: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"a": np.minimum(sets[first], sets[second]), "b": np.maximum(sets[first], sets[second])})


def link_neighbours(batches: Iterator[pd.DataFrame], mark_crowded: bool = False) -> Iterator[pd.DataFrame]:
    """Pair each row of a sorted partition with the next ``WINDOW`` if their keys share ``MIN_DEPTH`` values and they look similar.

    With ``mark_crowded``, a row whose region of shared values reaches further is paired with itself, and not
    with other such rows.
    """
    for rows in with_tail(batches, WINDOW + 1):
        keys = np.frombuffer(b"".join(rows["key"]), np.uint32).reshape(len(rows), KEY_VALUES)[:, :MIN_DEPTH]
        sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(len(rows), HASHES // 2)
        sets, label, order = (rows[c].to_numpy() for c in ("set_id", "label", "forest_order"))
        crowded = np.zeros(len(rows), bool)

        def neighbours(step: int) -> np.ndarray:
            return np.flatnonzero((keys[step:] == keys[:-step]).all(axis=1) & (order[step:] == order[:-step]))

        if mark_crowded and len(rows) > WINDOW + 1:
            far = neighbours(WINDOW + 1)
            crowded[far] = crowded[far + WINDOW + 1] = True
            yield ordered_pairs(sets, np.flatnonzero(crowded), np.flatnonzero(crowded))
        for step in range(1, min(WINDOW + 1, len(rows))):
            near = neighbours(step)
            near = near[(label[near] != label[near + step]) & ~(crowded[near] & crowded[near + step])]
            near = near[agreement(sketches[near], sketches[near + step]) >= LEAST_AGREEMENT]
            yield ordered_pairs(sets, near, near + step)


def candidate_pairs(sets: DataFrame, drawing: int) -> DataFrame:
    """Likely similar pairs (a, b) of sets with different labels, from one drawing of sorted orders.

    ``sets`` has columns set_id, signature, sketch and label.  ``n`` counts the orders; in the
    first drawing, a pair of a set with itself says in how many of them the set lay in a
    crowded region.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return link_neighbours(batches, mark_crowded=drawing == 0)

    keyed = sets.select("set_id", "label", "sketch", F.posexplode(sort_keys(drawing)).alias("forest_order", "key"))
    ordered = (keyed.repartitionByRange("forest_order", "key", "set_id")
               .sortWithinPartitions("forest_order", "key", "set_id"))
    return ordered.mapInPandas(link, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("n"))


def shared_counts(shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    _, column, count = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(shingles)), [len(own) for own in shingles])
    common = count[column] > 1
    row, column = row[common], (np.cumsum(count > 1) - 1)[column[common]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    shared = np.zeros((len(shingles), len(shingles)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((len(shingles), int(column[high - 1]) - start + 1), np.float32)
        present[row[low:high], column[low:high] - start] = 1
        shared += (present @ present.T).astype(np.int64)
    return shared


def first_reachable(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches through links."""
    reached = np.arange(len(linked))
    while True:
        further = np.where(linked, reached, len(linked)).min(axis=1)
        further = further[further]
        if (further == reached).all():
            return reached
        reached = further


def chance_met(keys: np.ndarray, order: np.ndarray, share: float) -> np.ndarray:
    """For each row of a sorted stretch, the chance that a partner of similarity ``share`` lies within its reach.

    Whoever shares more values with a row than the rows at the ends of its reach do lies between them.
    """
    place = np.arange(len(keys))
    depth = np.zeros(len(keys), np.int64)
    for end in (np.maximum(place - REACH, 0), np.minimum(place + REACH, len(keys) - 1)):
        same = (keys == keys[end]) & (order == order[end])[:, None]
        depth = np.maximum(depth, np.logical_and.accumulate(same, axis=1).sum(axis=1))
    return share ** (depth + 1.0)


def link_crowds(percent: int):
    """A function that compares the sets of a sorted partition exactly with those within ``REACH``.

    It gives pairs (a, b) of labels whose sets are linked, directly or through others.  Each set is also
    paired with itself, ``missed`` being the logarithm of the chance that a partner was not met.
    """
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if rows.empty:
                continue
            keys = np.frombuffer(b"".join(rows["key"]), np.uint32).reshape(len(rows), KEY_VALUES)
            label, order = rows["label"].to_numpy(), rows["forest_order"].to_numpy()
            met = np.minimum(chance_met(keys, order, percent / 100), 1 - 1e-9)
            yield pd.DataFrame({"a": rows["set_id"], "b": rows["set_id"], "missed": np.log1p(-met)})
            changes = np.flatnonzero((keys[1:, 0] != keys[:-1, 0]) | (order[1:] != order[:-1])) + 1
            for first, last in zip(np.append(0, changes), np.append(changes, len(rows))):
                for start in range(first, max(last - REACH, first + 1), REACH):
                    block = np.arange(start, min(start + 2 * REACH, last))
                    block = block[np.argsort(label[block], kind="stable")]
                    own = label[block]
                    if own[0] == own[-1]:
                        continue
                    shingles = [np.frombuffer(row, np.uint64) for row in rows["shingles"].iloc[block]]
                    sizes = np.array([len(row) for row in shingles])
                    shared = shared_counts(shingles)
                    linked = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
                    to = own[first_reachable(linked | (own[:, None] == own))]
                    new = own != to
                    yield pd.DataFrame({"a": to[new], "b": own[new], "missed": 0.0}).drop_duplicates()

    return link


def crowd_links(sets: DataFrame, drawing: int, percent: int) -> DataFrame:
    """Pairs (a, b) of labels of crowded sets that are linked, from one drawing of sorted orders.

    ``sets`` has columns set_id, signature, shingles and label.  A pair of a set with itself says in
    ``missed`` the logarithm of the chance that it did not meet a partner.
    """
    keyed = sets.select("set_id", "label", "shingles", F.posexplode(sort_keys(drawing)).alias("forest_order", "key"))
    ordered = (keyed.repartitionByRange("forest_order", "key", "set_id")
               .sortWithinPartitions("forest_order", "key", "set_id"))
    return (ordered.mapInPandas(link_crowds(percent), "a long, b long, missed double")
            .groupBy("a", "b").agg(F.sum("missed").alias("missed")))


def confirmed_pairs(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs whose full shingle sets are similar enough.

    Only the sets of the given pairs are moved, not all that are stored.
    """
    second = shingles.toDF("b", "shingles_b").join(pairs.select("b").distinct(), "b", "left_semi")
    return (pairs.join(shingles.toDF("a", "shingles_a"), "a").join(second, "b")
            .where(similar_sets(percent)("shingles_a", "shingles_b")).select("a", "b"))


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The sets' labels (set_id, label) after linked labels have become one."""
    moved = connected_components(links).toDF("label", "to")
    return save_table(labels.join(moved, "label", "left").select("set_id", F.coalesce("to", "label").alias("label")), "labels")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more; groups are the connected
    components.  Returns one row per row of ``documents``: doc_id, n_shingles
    (set size), component_id (the group's smallest doc_id), kept (this row has
    that doc_id), text_id (a hash that tells rows of one doc_id apart) and
    group_key (the group's own identity, NULL for a text without words).

    A NULL or wordless text has no shingles and is a group of its own.  Rows
    without a doc_id take part; a group of such rows alone has a NULL
    component_id, and all of its rows are kept.
    """
    described = save_table(
        documents.select("doc_id", F.xxhash64("text").alias("text_id"), describe_text("text").alias("d"))
        .select("doc_id", "text_id", "d.*"), "signatures")
    sets = described.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"),
        F.min(F.struct("doc_id", "text_id")).alias("sample"))
    sets = save_table(sets.withColumn("sketch", sketch("signature")), "sets")

    drawn = save_table(candidate_pairs(sets.withColumn("label", F.col("set_id")), 0), "pairs")
    pairs = drawn.where("a != b").select("a", "b")
    crowded = drawn.where((F.col("a") == F.col("b")) & (F.col("n") >= CROWDED_ORDERS)).select(F.col("a").alias("set_id"))
    touched = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(crowded).distinct()
    touched = save_table(sets.select("set_id", "sample").join(touched, "set_id").join(crowded.withColumn("crowded", F.lit(True)), "set_id", "left"), "candidates")
    wanted = save_table(touched.select("set_id", F.col("sample.doc_id").alias("_doc"), F.col("sample.text_id").alias("_text")),
                        "wanted")
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    texts = (possibly_in(texts, "_text", wanted.select("_text")).join(wanted, texts["doc_id"].eqNullSafe(wanted["_doc"]) & (texts["_text"] == wanted["_text"]))
             .select("set_id", "text").dropDuplicates(["set_id"]))
    shingles = save_table(texts.select("set_id", shingle_bytes("text").alias("shingles")), "shingles")

    found = save_table(confirmed_pairs(pairs, shingles, percent), "similar")
    labels = joined_labels(touched.select("set_id", F.col("set_id").alias("label")), found)
    crowd = save_table(shingles.join(touched.where("crowded").select("set_id"), "set_id")
                       .select("set_id", "shingles", signature_of("shingles").alias("signature"), F.lit(0.0).alias("missed")), "crowd")
    drawing, quiet = 1, 0
    while quiet < QUIET_DRAWINGS and not crowd.isEmpty():
        met = save_table(crowd_links(crowd.join(labels, "set_id"), drawing, percent), "met")
        found = met.where("a != b").select("a", "b")
        if found.isEmpty():
            quiet += 1
        else:
            quiet = 0
            labels = joined_labels(labels, found)
        chances = met.where("a = b").select(F.col("a").alias("set_id"), F.col("missed").alias("more"))
        crowd = save_table(crowd.join(chances, "set_id").withColumn("missed", F.col("missed") + F.col("more")).drop("more")
                           .where(F.col("missed") > math.log(MISSED)), "crowd")
        drawing += 1

    grouped = sets.select("set_id", "first_id").join(labels, "set_id", "left")
    grouped = grouped.select("set_id", "first_id", F.coalesce("label", "set_id").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = save_table(grouped.join(smallest, "label").select("set_id", "component_id", F.col("label").alias("group_key")), "groups")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (described.join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_id", "group_key"))


def one_of_each_group(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``documents`` without near-duplicates: the row with the smallest doc_id of each group stays.

    Of repeated rows (same doc_id and text) one stays; texts without words all stay.
    """
    rows = near_duplicates(documents, percent)
    first = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(F.struct("doc_id", "text_id")).alias("row"))
    staying = save_table(first.select("row.*").union(rows.where("group_key IS NULL").select("doc_id", "text_id"))
                         .distinct().toDF("_doc", "_text"), "staying")
    known = documents.withColumn("_own", F.xxhash64("text"))
    kept = known.join(staying, known["doc_id"].eqNullSafe(staying["_doc"]) & (known["_own"] == staying["_text"]))
    return kept.dropDuplicates(["_doc", "_text"]).select(*[F.col(f"`{c}`") for c in documents.columns])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
