"""Benchmark passages in documents, found with a bounded number of edits.

An item of n characters may differ by ``edits`` = n // CHARS_PER_EDIT insertions,
deletions or replacements.  Cut into ``edits`` + 1 pieces, at least one piece then
survives unchanged in every copy (the pigeonhole principle), so one search for all
pieces finds every place to look at.  Each place is verified with Myers' bit-parallel
edit distance.  A-Z are lower-cased and white space characters count as spaces.
Items too short for an edit are found where they stand as whole words.

Items are taken in blocks of bounded size; every block is matched against all
documents, so neither the driver nor a task holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.session import save_table

CHARS_PER_EDIT = 20
LEAST_ITEM_BYTES = 10
BLOCK_CHARS = 2_000_000
UNSPACED = "\u2e80"  # From here on, most scripts write words without spaces between them.
FOLD = bytes(ord(" ") if chr(b) in "\t\n\v\f\r" else ord(chr(b).lower()) if b < 128 else b for b in range(256))
MATCHES = "array<struct<item_id: long, match_start: long, match_end: long, edits: long>>"
MATCH_FIELDS = ["item_id", "match_start", "match_end", "edits"]
EMPTY_RESULT = "doc_id long, item_id long, match_start long, match_end long, edits long"


def fold(text: str) -> str:
    """The text with A-Z lower-cased and ASCII white space as spaces; no character moves."""
    return text.encode().translate(FOLD).decode()


def last_row_scores(pattern: str, text: str) -> Iterator[int]:
    """For each end position in ``text``, the fewest edits between ``pattern`` and a substring ending there."""
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    equal: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        equal[char] |= 1 << i
    rises, falls, score = full, 0, size
    for char in text:
        match = equal.get(char, 0)
        diagonal = ((((match & rises) + rises) ^ rises) | match) & full
        up, down = falls | (~(diagonal | rises) & full), rises & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        stay = match | falls
        rises, falls = down | (~(stay | up) & full), up & stay
        yield score


def copies(pattern: str, text: str, budget: int) -> Iterator[tuple[int, int, int]]:
    """The spans of ``text`` within ``budget`` edits of ``pattern``, one after the other, with their edits.

    Of the ends within twice the budget after the first possible one, the closest counts.
    """
    best, until, least_end = None, 0, 0
    for end, edits in enumerate(chain(last_row_scores(pattern, text), [budget + 1] * (2 * budget + 1)), 1):
        if best and end > until:
            edits_of_best, last = best
            back = last_row_scores(pattern[::-1], text[max(0, last - len(pattern) - budget):last][::-1])
            yield next(last - i for i, score in enumerate(back, 1) if score <= edits_of_best), last, edits_of_best
            best, least_end = None, last + len(pattern) - budget
        if edits <= budget and end >= least_end and (not best or edits < best[0]):
            until = until if best else end + 2 * budget
            best = edits, end


def is_whole(text: str, start: int, end: int) -> bool:
    """Does no word of a script with spaces go on beyond the span's ends?"""
    return not any(0 < at < len(text) and all(c.isalnum() and c < UNSPACED for c in text[at - 1:at + 1])
                   for at in (start, end))


class ItemMatcher:
    """Finds a block of items in texts."""

    def __init__(self, items: Iterable[tuple[int, str]]) -> None:
        self.items = [(item_id, fold(text)) for item_id, text in items]
        pieces = defaultdict(list)
        for index, (_, text) in enumerate(self.items):
            count = len(text) // CHARS_PER_EDIT + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[text[start:end]].append((index, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of each copy of an item in ``text``."""
        text = fold(text)
        windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for last, places in self.pieces.iter(text):
            for index, piece_end in places:
                item_id, item = self.items[index]
                budget, start = len(item) // CHARS_PER_EDIT, last + 1 - piece_end
                left, right = max(0, start - budget), start + len(item) + budget
                known = windows[index]
                if budget:
                    while known and known[-1][1] >= left:
                        left, right = min(left, known[-1][0]), max(right, known.pop()[1])
                    known.append((left, right))
                elif (not known or known[-1][1] <= left) and is_whole(text, left, right):
                    known[:] = [(left, right)]
                    yield item_id, left, right, 0
        for index, known in windows.items():
            item_id, item = self.items[index]
            budget = len(item) // CHARS_PER_EDIT
            for left, right in known if budget else ():
                for start, end, edits in copies(item, text[left:right], budget):
                    yield item_id, left + start, left + end, edits


_matchers: dict[int, ItemMatcher] = {}


def worker_matcher(block: Broadcast) -> ItemMatcher:
    """This Python worker's matcher for a broadcast block of items."""
    items = block.value
    if id(items) not in _matchers:
        _matchers.clear()
        _matchers[id(items)] = ItemMatcher(items)
        _matchers[id(items)].source = items
    return _matchers[id(items)]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items long enough to recognize, in blocks of at most ``BLOCK_CHARS`` characters (or one item)."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        if text is None or len(text.strip().encode()) < LEAST_ITEM_BYTES:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each copy of a benchmark item in a document, with character offsets and the edits it took.

    Documents without a match give no row, as do NULL texts.  Items of fewer than
    ``CHARS_PER_EDIT`` characters match exactly, as whole words; those that are NULL or
    have fewer than ``LEAST_ITEM_BYTES`` bytes in UTF-8 (ten Latin letters, four Chinese
    characters) are too common to tell a leak and match nothing.  An empty benchmark
    gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")

    def matched(block: Broadcast) -> DataFrame:
        @F.pandas_udf(MATCHES)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = worker_matcher(block)
            for rows in batches:
                yield pd.Series([[dict(zip(MATCH_FIELDS, match)) for match in matcher.matches(text)] for text in rows])

        return texts.select("doc_id", F.inline(search("text")))

    found: list[DataFrame] = []
    for block in item_blocks(benchmark):
        if found:
            found[-1] = save_table(found[-1], "benchmark-matches")
        found.append(matched(spark.sparkContext.broadcast(block)))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], EMPTY_RESULT)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item; NULL texts stay."""
    for number, items in enumerate(item_blocks(benchmark)):
        if number:
            documents = save_table(documents, "without-benchmark")
        block = documents.sparkSession.sparkContext.broadcast(items)
        documents = documents.where(~holds_item(block)(F.coalesce("text", F.lit(""))))
    return documents


def holds_item(block: Broadcast):
    """A column function: does the text hold a copy of an item of the block?"""

    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = worker_matcher(block)
        for texts in batches:
            yield pd.Series([next(matcher.matches(text), None) is not None for text in texts], dtype=bool)

    return holds


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))
