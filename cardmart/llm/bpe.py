"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the split pattern, and each pre-token is merged
by itself: the adjacent pair with the lowest merge rank first, the leftmost of
equal ones.  The next pair comes from a rank queue: one bucket of positions per
rank, and a two-level bitmap of the non-empty buckets whose lowest set bit names
the next rank.  Entries that a later merge has made stale are skipped when they
come up.  A merge therefore costs the same in a pre-token of ten bytes and in one
of ten million.

Short pre-tokens that a worker meets for the first time are merged together: laid
out in one array with a separator between them, they share one queue, and all
pre-tokens waiting for the same rank take their leftmost merge in one numpy step.

NULL texts encode as the empty text.  Token ids travel as packed little-endian
unsigned 32-bit integers, four bytes a token.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(SPLIT_PATTERN)
LONGEST_KEPT = 64
BLOCK_BITS = 8
NO_PAIR = -1
# Texts are read in runs of about so many characters, which bounds what a worker holds at once.
RUN_LENGTH = 2_000_000
# Merging side by side pays from about so many new pre-tokens; fewer are merged one by one.
SIDE_BY_SIDE = 10_000
# A byte that UTF-8 never uses keeps pre-tokens apart.
SEPARATOR = b"\xff"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions by merge rank, lowest rank and leftmost position first."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.blocks: dict[int, int] = defaultdict(int)
        self.summary = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            block = rank >> BLOCK_BITS
            self.blocks[block] |= 1 << (rank & ((1 << BLOCK_BITS) - 1))
            self.summary |= 1 << block
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """The next (rank, position); the queue must not be empty."""
        block = (self.summary & -self.summary).bit_length() - 1
        bits = self.blocks[block]
        rank = (block << BLOCK_BITS) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            bits &= bits - 1
            self.blocks[block] = bits
            if not bits:
                self.summary &= self.summary - 1
        return rank, position

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add many positions for :meth:`take`, one array to each rank's bucket; ``NO_PAIR`` is left out."""
        mergeable = ranks >= 0
        ranks, positions = ranks[mergeable], positions[mergeable]
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
            else:
                self.push(rank, positions[start:stop])

    def take(self) -> tuple[int, np.ndarray]:
        """The next rank with all positions that :meth:`push_all` added; the queue must not be empty."""
        block = (self.summary & -self.summary).bit_length() - 1
        bits = self.blocks[block]
        rank = (block << BLOCK_BITS) + (bits & -bits).bit_length() - 1
        self.blocks[block] = bits & (bits - 1)
        if not self.blocks[block]:
            self.summary &= self.summary - 1
        return rank, np.concatenate(self.buckets.pop(rank))


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one pre-token."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    rank_of = ranks.get
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    pair_rank = [rank_of(piece[i:i + 2], NO_PAIR) for i in range(size - 1)]
    pair_rank.append(NO_PAIR)
    queue = RankQueue()
    push = queue.push
    for position, rank in enumerate(pair_rank):
        if rank >= 0:
            push(rank, position)
    while queue.summary:
        rank, left = queue.pop()
        if pair_rank[left] != rank:
            continue
        right = ends[left]
        end = ends[right]
        ends[left] = end
        pair_rank[right] = NO_PAIR
        if end < size:
            before[end] = left
            rank = pair_rank[left] = rank_of(piece[left:ends[end]], NO_PAIR)
            if rank >= 0:
                push(rank, left)
        else:
            pair_rank[left] = NO_PAIR
        previous = before[left]
        if previous >= 0:
            rank = pair_rank[previous] = rank_of(piece[previous:end], NO_PAIR)
            if rank >= 0:
                push(rank, previous)
    ids = []
    position = 0
    while position < size:
        ids.append(ranks[piece[position:ends[position]]])
        position = ends[position]
    return ids


class PairTable:
    """The merged token's rank for arrays of adjacent token ids, ``NO_PAIR`` where two tokens don't merge."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.width = max(ranks.values(), default=0) + 2
        pairs = sorted((ranks[token[:cut]] * self.width + ranks[token[cut:]], rank) for token, rank in ranks.items()
                       for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.keys, self.merged = np.array([*pairs, (np.iinfo(np.int64).max, NO_PAIR)], np.int64).T.copy()
        self.byte_ids = np.array([ranks.get(bytes([byte]), self.width - 1) for byte in range(256)], np.int32)
        self.byte_ids[SEPARATOR[0]] = self.width - 1

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * np.int64(self.width) + right
        place = self.keys.searchsorted(wanted)
        return np.where(self.keys[place] == wanted, self.merged[place], NO_PAIR).astype(np.int32)


def encode_pieces(pieces: list[bytes], pairs: PairTable) -> list[bytes]:
    """The packed token ids of many non-empty pre-tokens, merged side by side.

    Every pre-token merges in the order it would alone: the queue's lowest rank is
    the lowest of each pre-token that holds it, and each of those takes its
    leftmost merge before the queue is asked again.
    """
    laid_out = np.frombuffer(SEPARATOR + b"".join(piece + SEPARATOR for piece in pieces), np.uint8)
    owner = np.cumsum(laid_out == SEPARATOR[0], dtype=np.int32)
    ids = pairs.byte_ids[laid_out]
    after = np.arange(1, len(ids) + 1, dtype=np.int32)
    before = np.arange(-1, len(ids) - 1, dtype=np.int32)
    alive = np.ones(len(ids), bool)
    pair_rank = np.append(pairs(ids[:-1], ids[1:]), np.int32(NO_PAIR))
    queue = RankQueue()
    queue.push_all(pair_rank, np.arange(len(ids), dtype=np.int32))
    while queue.summary:
        rank, left = queue.take()
        left = left[pair_rank[left] == rank]
        if len(left) > 1:
            left.sort()
            owners = owner[left]
            leftmost = np.append(True, owners[1:] != owners[:-1])
            later = left[~leftmost]
            queue.push_all(np.full(len(later), rank), later)
            left = left[leftmost]
        right = after[left]
        end = after[right]
        previous = before[left]
        ids[left] = rank
        alive[right] = False
        pair_rank[right] = NO_PAIR
        after[left] = end
        before[end] = left
        changed = np.concatenate([left, previous])
        pair_rank[changed] = pairs(ids[changed], np.concatenate([ids[end], ids[left]]))
        queue.push_all(pair_rank[changed], changed)
    kept = ids[alive]
    packed = kept.astype("<u4").tobytes()
    bounds = (4 * np.flatnonzero(kept == pairs.width - 1)).tolist()
    return [packed[start + 4:stop] for start, stop in zip(bounds, bounds[1:])]


class PieceCache(dict):
    """Packed ids by pre-token.  Emptied when ``limit`` entries are held; long pieces are not kept."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 150_000) -> None:
        super().__init__()
        self.ranks = ranks
        self.pairs = PairTable(ranks)
        self.limit = limit

    def learn(self, pieces: set[str]) -> None:
        """Encode the short ones of ``pieces`` that are not held yet, all at once if they are many."""
        new = [piece for piece in pieces if piece not in self and len(piece) <= LONGEST_KEPT]
        if len(new) < SIDE_BY_SIDE:
            return
        if len(self) + len(new) > self.limit:
            known = {piece: self[piece] for piece in pieces if piece in self}
            self.clear()
            self.update(known)
        encoded = [piece.encode() for piece in new]
        whole = [self.ranks.get(piece) for piece in encoded]
        merged = iter(encode_pieces([piece for piece, rank in zip(encoded, whole) if rank is None], self.pairs))
        self.update((piece, next(merged) if rank is None else rank.to_bytes(4, "little"))
                    for piece, rank in zip(new, whole))

    def __missing__(self, piece: str) -> bytes:
        packed = np.array(encode_piece(piece.encode(), self.ranks), "<u4").tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = packed
        return packed


def cut(text: str) -> Iterator[list[str]]:
    """The text's pre-tokens, in lists of bounded length."""
    if len(text) <= RUN_LENGTH:
        yield SPLIT.findall(text)
        return
    matches = SPLIT.finditer(text)
    while part := [match[0] for match in islice(matches, RUN_LENGTH // 4)]:
        yield part


class Encoder:
    """Encodes whole texts with one rank table, keeping the ids of short pre-tokens it has met."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.pieces = PieceCache(ranks)

    def encode_run(self, run: list[list[str]]) -> list[bytes]:
        self.pieces.learn(set().union(*run))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in run]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[list[bytes]]:
        """The packed ids of each text, in order, a list for every run of texts."""
        run, length = [], 0
        for text in texts:
            *parts, last = [[], *cut(text or "")]
            if len(parts) > 1:
                # A text longer than a run is encoded part by part.
                yield self.encode_run(run)
                run, length = [], 0
                yield [b"".join(packed for part in (*parts, last) for packed in self.encode_run([part]))]
                continue
            run.append(last)
            length += len(text or "")
            if length >= RUN_LENGTH:
                yield self.encode_run(run)
                run, length = [], 0
        yield self.encode_run(run)

    def encode(self, text: str | None) -> bytes:
        """The text's ids, packed."""
        return b"".join(packed for run in self.encode_all([text]) for packed in run)


class Tokenizer:
    """Encoder and decoder over one rank table; the table reaches each worker once, as a broadcast."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
        self.ranks = spark.sparkContext.broadcast(load_ranks(path))

    def encode(self, text: Column) -> Column:
        """Packed token ids of each whole text."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder = Encoder(ranks.value)
            for texts in batches:
                for run in encoder.encode_all(texts):
                    yield pd.Series(run, dtype=object)

        return encode_texts(text)

    def decode(self, tokens: Column) -> Column:
        """The bytes that packed token ids stand for."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def decode_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            token_bytes = {rank: token for token, rank in ranks.value.items()}.__getitem__
            for rows in batches:
                yield pd.Series([b"".join(b"".join(map(token_bytes, np.frombuffer(row[start:start + RUN_LENGTH], "<u4").tolist()))
                                          for start in range(0, len(row or b""), RUN_LENGTH)) for row in rows], dtype=object)

        return decode_tokens(tokens)


def encode_documents(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``documents`` with two more columns: ``tokens`` (packed ids) and ``n_tokens``.

    Columns of those names that are already there are replaced.
    """
    return (documents.withColumn("tokens", tokenizer.encode(F.col("text")))
            .withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long")))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes, one row per document."""
    tokenizer = Tokenizer(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(tokenizer.decode(F.col("tokens")), 256).alias("decoded_sha256"))
