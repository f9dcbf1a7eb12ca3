"""Exact repeats of whole texts, found in compressed radix tries.

Texts are dealt to tasks by ranges of their first characters.  The ranges adapt to the
data: where many texts begin alike, a hash of the whole text and then the document id
divide them further, so that no prefix and no text, however common, fills one task.  Each
task inserts its texts into a trie whose ends hold the smallest id with that text.  Only a
text at the edge of a range can continue in the next one; for these few the smallest ids
are compared across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.session import save_table

# Text bytes that one task holds in its trie, about.
TASK_BYTES = 32 << 20
PREFIX = 64
# Rows without an id come after all others.
NO_ID = 1 << 63
BATCH = 10_000
MARKED = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("description", pa.string()), ("repeated", pa.bool_()),
                    ("edge", pa.binary())])


class Node:
    """A trie node: the bytes that lead to it, its children by their first byte, and the smallest id that ends here."""

    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes, least: int | None = None) -> None:
        self.label = label
        self.children: dict[int, Node] | None = None
        self.least = least


def shared_length(label: bytes, text: bytes, start: int) -> int:
    """How many bytes of ``label`` the text repeats from ``start`` on, found by halving."""
    low, high = 0, min(len(label), len(text) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[start + low:start + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed radix trie over whole texts."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, text: bytes, number: int) -> Node:
        """Add a text with its id; returns the node where the text ends."""
        node, at = self.root, 0
        while at < len(text):
            child = (node.children or {}).get(text[at])
            if child is None:
                child = Node(text[at:])
                if node.children is None:
                    node.children = {}
                node.children[text[at]] = child
                node = child
                break
            if not text.startswith(child.label, at):
                shared = shared_length(child.label, text, at)
                fork = Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children = {child.label[0]: child}
                node.children[text[at]] = child = fork
            at += len(child.label)
            node = child
        if node.least is None or number < node.least:
            node.least = number
        return node


def marked_rows(describe: Callable[[bytes], str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition function: each row's description and whether its text repeats one with a smaller id."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids, parts, ends, found = TextTrie(), [], [], [], {}
        for batch in batches:
            for number, part, text, prefix, key in zip(*(column.to_pylist() for column in batch.columns)):
                end = trie.insert(text, NO_ID if number is None else number)
                if end not in found:
                    found[end] = describe(text), (prefix, key), hashlib.sha256(text).digest()
                ids.append(number)
                parts.append(part)
                ends.append(end)
        places = [place for _, place, _ in found.values()] or [None]
        first, last = min(places), max(places)
        for start in range(0, len(ids), BATCH):
            rows = []
            for number, part, end in zip(*(column[start:start + BATCH] for column in (ids, parts, ends))):
                description, place, digest = found[end]
                repeated = (NO_ID if number is None else number) > end.least
                at_edge = not repeated and place in (first, last)
                rows.append((number, part, description, repeated, digest if at_edge else None))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), MARKED.types)],
                                             schema=MARKED)

    return mark


def with_repeats(documents: DataFrame, part: str, describe: Callable[[bytes], str]) -> DataFrame:
    """doc_id, part, description and ``repeated`` of every row of ``documents``.

    ``describe`` gets a text as UTF-8 bytes and is called once for each text and
    task.  ``repeated`` rows have the same whole text as a row with a smaller
    doc_id.  A NULL text counts as empty; a row without doc_id comes after all
    rows with one, and rows of one doc_id do not repeat each other.
    """
    texts = documents.select("doc_id", F.col(part).cast("string").alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    keyed = texts.select("doc_id", "part", F.encode("text", "utf-8").alias("text"),
                         F.encode(F.left("text", F.lit(PREFIX)), "utf-8").alias("prefix"), F.xxhash64("text").alias("key"))
    ranges = keyed.repartitionByRange(int(size // TASK_BYTES) + 1, "prefix", "key", "doc_id")
    rows = save_table(ranges.mapInArrow(marked_rows(describe), "doc_id long, part string, description string, repeated boolean, "
                                        "edge binary"), "repeats")
    edges = rows.where("edge IS NOT NULL")
    least = edges.groupBy("edge").agg(F.min("doc_id").alias("least"))
    repeated = F.coalesce(F.col("doc_id") > F.col("least"), F.col("least").isNotNull())
    return (rows.where("edge IS NULL").drop("edge")
            .unionByName(edges.join(least, "edge").select("doc_id", "part", "description", repeated.alias("repeated"))))
