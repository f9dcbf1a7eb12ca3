"""A hidden Markov language model of words, trained on and applied to whole texts.

Words are runs of characters other than ASCII white space, A-Z lower-cased; every text
ends with one more token, its end.  The ``TOP_WORDS`` most frequent words are symbols
of their own, every other word belongs to one of ``CLASSES`` symbols by its ending.
Latent states emit symbols, and a word of a class has its smoothed share of the class,
so the model gives every text a proper probability whatever words it holds.

Baum-Welch runs over all training texts, each as one sequence however long: each task gathers the expected counts of its
own texts, Spark sums them by symbol, and only the summed table, of a size that does
not depend on the corpus, comes back to set the next model.  Rare words never pass
through one place: their counts are joined to where they occur.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardmart.session import save_table

STATES = 8
TOP_WORDS = 16384
CLASSES = 1024
END = TOP_WORDS + CLASSES
SYMBOLS = END + 1
ITERATIONS = 8
PIECE = 64
PIECES_AT_ONCE = 4096
LEVELS_PER_DOUBLING = 16
STAY = 0.95
ONES = np.ones((STATES, 1), np.float32)


class Model(NamedTuple):
    """Probabilities: first state, next state by state, and symbol by state (one row per symbol)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def words_of(text: str | None) -> list[bytes]:
    return text.encode().lower().split() if text else []


def word_class(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % CLASSES


def word_id(word: bytes) -> int:
    """A 64-bit hash, as a signed number."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, word_id, class, n) of all words in the column ``text``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts: Counter = Counter()
            for text in rows["text"]:
                counts.update(words_of(text))
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    @F.pandas_udf("word_id long, class int")
    def described(words: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"word_id": [word_id(w) for w in words], "class": [word_class(w) for w in words]})

    counts = texts.select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.select("word", "n", described("word").alias("d")).select("word", "d.*", "n")


class SymbolTable(dict):
    """Symbols by word: the frequent words', and classes for all others, which are not kept."""

    def __missing__(self, word: bytes) -> int:
        return TOP_WORDS + word_class(word)


def as_symbols(text: Column, top_words: list[bytes]) -> Column:
    """The text as packed 16-bit symbols, and the ids of its words that are not frequent."""
    table = SymbolTable({word: i for i, word in enumerate(top_words)})

    @F.pandas_udf("symbols binary, rare array<long>")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text)
            symbols = np.fromiter(map(table.__getitem__, words), np.uint16, len(words))
            rare = [word_id(words[i]) for i in np.flatnonzero(symbols >= TOP_WORDS)]
            rows.append((np.append(symbols, np.uint16(END)).tobytes(), np.array(rare, np.int64)))
        return pd.DataFrame(rows, columns=["symbols", "rare"])

    return encoded(text)


def most_frequent(counts: DataFrame, size: int) -> list[Row]:
    """The ``size`` words with the highest counts, ties in the order of the words.

    The number of words at each level of frequency shows first which words can be among
    them, so tasks rank and send few others.
    """
    level = F.floor(F.log2("n") * LEVELS_PER_DOUBLING)
    found = 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        found += row["words"]
        if found >= size:
            counts = counts.where(level >= row["level"])
            break
    return save_table(counts.orderBy(F.desc("n"), "word").limit(size), "top-words").orderBy(F.desc("n"), "word").collect()


class Pieces:
    """Texts cut into pieces of ``PIECE`` symbols, ordered by their place in the text, then by its length.

    ``before`` holds the states at the end of the piece before (zeros at the start of a
    text), ``expected`` those expected at the first symbol, and ``later`` how well each
    last state explains the rest of the text.
    """

    def __init__(self, model: Model, sequences: list[np.ndarray]) -> None:
        sequences = sorted(sequences, key=len, reverse=True)
        lengths = np.array([len(s) for s in sequences])
        self.joined = np.concatenate(sequences)
        reaching = np.searchsorted(-lengths, -np.arange(0, lengths[0], PIECE))
        self.number = np.repeat(np.arange(len(reaching)), reaching)
        place = np.cumsum(reaching) - reaching
        text = np.arange(len(self.number)) - place[self.number]
        self.begin = (np.cumsum(lengths) - lengths)[text] + self.number * PIECE
        self.size = np.minimum(PIECE, lengths[text] - self.number * PIECE)
        self.before = np.zeros((len(text), STATES), np.float32)
        self.expected = np.tile(model.start, (len(text), 1))
        self.later = np.ones((len(text), STATES), np.float32)
        cuts = [(slice(a, a + n), slice(b, b + n)) for a, b, n in zip(place, place[1:], reaching[1:])]
        if cuts:
            self.link(model, cuts, np.flatnonzero(lengths[text] > PIECE))

    def blocks(self, pieces: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pieces, longest first, with their symbols by step, and which places hold one."""
        pieces = pieces[np.argsort(-self.size[pieces], kind="stable")]
        for at in range(0, len(pieces), PIECES_AT_ONCE):
            chosen = pieces[at:at + PIECES_AT_ONCE]
            steps = np.arange(self.size[chosen[0]])[:, None]
            filled = steps < self.size[chosen]
            yield chosen, self.joined[np.where(filled, self.begin[chosen] + steps, 0)], filled

    def link(self, model: Model, cuts: list[tuple[slice, slice]], pieces: np.ndarray) -> None:
        """Carry the forward and backward states over the cuts.

        Each piece first gives a matrix from its first state to its last one, for all
        pieces side by side, so a long text takes few steps one after the other.
        """
        through = np.empty((STATES, len(self.size), STATES), np.float32)
        for chosen, symbols, filled in self.blocks(pieces):
            emit = model.emit[symbols]
            passed = np.eye(STATES, dtype=np.float32)[:, None] * emit[0]
            for t, running in enumerate(filled.sum(axis=1)):
                if t:
                    passed[:, :running] = passed[:, :running] @ model.move * emit[t, :running]
                if t % 4 == 3:
                    passed /= passed.sum(axis=0) @ ONES
            through[:, chosen] = passed
        for here, there in cuts:
            state = np.einsum("ri,irk->rk", self.expected[here], through[:, here])
            self.before[there] = state / (state @ ONES)
            self.expected[there] = self.before[there] @ model.move
        for here, there in reversed(cuts):
            state = np.einsum("irk,rk->ri", through[:, there], self.later[there]) @ model.move.T
            self.later[here] = state / (self.before[there] * state @ ONES)


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each state emits each symbol, follows another, and starts a text, by the scaled forward-backward recursion.

    Pieces of texts run side by side, and the states carried over their cuts make the
    counts those of the uncut texts.
    """
    # Only the states' shares at each symbol matter here, so rare symbols need not have tiny probabilities.
    model = model._replace(emit=model.emit / model.emit.max(axis=1, keepdims=True))
    pieces = Pieces(model, sequences)
    emitted, moves, starts = np.zeros((SYMBOLS, STATES)), np.zeros((STATES, STATES)), np.zeros(STATES)
    for chosen, symbols, filled in pieces.blocks(np.arange(len(pieces.size))):
        emit, running = model.emit[symbols], filled.sum(axis=1)
        states, scale = np.empty_like(emit), np.empty((*symbols.shape, 1), np.float32)
        expected, backward = pieces.expected[chosen], pieces.later[chosen]
        for t, n in enumerate(running):
            state = expected[:n] * emit[t, :n]
            scale[t, :n] = state @ ONES
            states[t, :n] = state / scale[t, :n]
            expected = states[t, :n] @ model.move
        for t, n in reversed(list(enumerate(running))):
            ahead = emit[t, :n] * backward[:n] / scale[t, :n]
            states[t, :n] *= backward[:n]
            moves += (states[t - 1, :n] if t else pieces.before[chosen]).T @ ahead * model.move
            backward[:n] = ahead @ model.move.T
        starts += states[0, pieces.number[chosen] == 0].sum(axis=0, dtype=np.float64)
        seen, weights = symbols[filled], states[filled]
        emitted += np.column_stack([np.bincount(seen, weights[:, k], SYMBOLS) for k in range(STATES)])
    return emitted, moves, starts


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each whole sequence, by the scaled forward recursion."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    joined = np.concatenate([sequences[i] for i in order])
    first = np.cumsum(lengths) - lengths
    total = np.zeros(len(order))
    state = np.broadcast_to(model.start, (len(order), STATES))
    running = len(order)
    for t in range(int(lengths[0])):
        while lengths[running - 1] <= t:
            running -= 1
        state = state[:running]
        state = (state @ model.move if t else state) * model.emit[joined[first[:running] + t]]
        scale = state.sum(axis=1)
        total[:running] += np.log10(scale)
        state = state / scale[:, None]
    answers = np.empty(len(order))
    answers[order] = total
    return answers


def first_model(frequency: np.ndarray, seed: int = 0) -> Model:
    """States that mostly stay, and whose words differ at random from the overall frequencies."""
    emit = frequency[:, None] * np.random.default_rng(seed).lognormal(0, 0.5, (SYMBOLS, STATES))
    move = np.full((STATES, STATES), (1 - STAY) / (STATES - 1))
    np.fill_diagonal(move, STAY)
    return Model(np.full(STATES, 1 / STATES, np.float32), move.astype(np.float32),
                 (emit / emit.sum(axis=0)).astype(np.float32))


def next_model(counts: np.ndarray, frequency: np.ndarray) -> Model:
    """The model that fits summed expected counts, a little smoothed; rows: symbols, then moves, then starts."""
    emit = counts[:SYMBOLS] + 10 * frequency[:, None]
    move = counts[SYMBOLS:SYMBOLS + STATES] + 0.1
    start = counts[SYMBOLS + STATES] + 0.1
    return Model((start / start.sum()).astype(np.float32), (move / move.sum(axis=1, keepdims=True)).astype(np.float32),
                 (emit / emit.sum(axis=0)).astype(np.float32))


def unpack(rows: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(row, np.uint16) for row in rows]


def baum_welch(encoded: DataFrame, frequency: np.ndarray, iterations: int = ITERATIONS) -> Model:
    """Train on the column ``symbols`` of all rows."""
    model = first_model(frequency)
    names = [f"s{k}" for k in range(STATES)]

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((SYMBOLS + STATES + 1, STATES))
        for rows in batches:
            if len(rows):
                total += np.vstack(expected_counts(model, unpack(rows["symbols"])))
        used = np.flatnonzero(total.sum(axis=1))
        yield pd.DataFrame(total[used], columns=names).assign(place=used)

    for _ in range(iterations):
        summed = (encoded.select("symbols").mapInPandas(gather, ", ".join(f"{n} double" for n in names) + ", place long")
                  .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
        counts = np.zeros((SYMBOLS + STATES + 1, STATES))
        counts[summed["place"].to_numpy(int)] = summed[names].to_numpy()
        model = next_model(counts, frequency)
    return model


def score_texts(documents: DataFrame, learn_from: Column, iterations: int = ITERATIONS) -> DataFrame:
    """The log10 probability of every document's text under a model of those where ``learn_from`` holds.

    Returns one row per row of ``documents``: doc_id, held_out (not learned
    from), n_tokens, n_known (tokens that occur in the training texts),
    train_tokens, base_score (of a smoothed unigram model, for comparison) and
    score.  A NULL text counts as empty and is its end token alone.
    """
    documents = documents.select("doc_id", "text", (~F.coalesce(learn_from, F.lit(False))).alias("held_out"))
    counts = save_table(count_words(documents.where("NOT held_out")), "word-counts")
    n_texts = documents.where("NOT held_out").count()
    top = most_frequent(counts, TOP_WORDS)
    top_words = [bytes(row["word"]) for row in top]
    rarest = top[-1] if top else None
    rare = counts.where((F.col("n") < rarest["n"]) | (F.col("n") == rarest["n"]) & (F.col("word") > rarest["word"])
                        if rarest else F.lit(False))

    sums, types = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
    sums[:len(top)], types[:len(top)] = [row["n"] for row in top], 1
    for row in rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():
        sums[TOP_WORDS + row["class"]], types[TOP_WORDS + row["class"]] = row["n"], row["types"]
    sums[END], types[END] = n_texts, n_texts > 0
    train_tokens = int(sums.sum())
    # In a class, every known word weighs its count and a half, and all unknown words together a half.
    in_class = np.zeros(SYMBOLS)
    in_class[TOP_WORDS:END] = np.log10(sums[TOP_WORDS:END] + 0.5 * (types[TOP_WORDS:END] + 1))
    alone = np.log10(sums + 0.5)
    alone[TOP_WORDS:END] = 0
    known = (sums > 0).astype(int)
    known[TOP_WORDS:END] = 0
    all_words = float(np.log10(train_tokens + 0.5 * (types.sum() + 1)))

    encoded = save_table(documents.select("doc_id", "held_out", as_symbols(F.col("text"), top_words).alias("e"))
                         .select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "held_out", "e.*"), "symbols")
    frequency = (sums + 0.5) / (sums + 0.5).sum()
    model = baum_welch(encoded.where("NOT held_out"), frequency, iterations)

    @F.pandas_udf("n_tokens long, known_symbols long, base double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequences = unpack(rows)
            yield pd.DataFrame({
                "n_tokens": [len(s) for s in sequences], "known_symbols": [int(known[s].sum()) for s in sequences],
                "base": [alone[s].sum() - all_words * len(s) for s in sequences],
                "score": log_likelihoods(model, sequences) - [in_class[s].sum() for s in sequences]})

    occurrences = encoded.select("row_id", F.explode("rare").alias("word_id"))
    shares = (occurrences.join(rare.select("word_id", "n"), "word_id", "left").groupBy("row_id")
              .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"), F.count("n").alias("rare_known")))
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return (encoded.select("row_id", "doc_id", "held_out", scored("symbols").alias("s")).join(shares, "row_id", "left")
            .select("doc_id", "held_out", "s.n_tokens",
                    (F.col("s.known_symbols") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(train_tokens).cast("long").alias("train_tokens"),
                    (F.col("s.base") + rare_score).alias("base_score"), (F.col("s.score") + rare_score).alias("score")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a fifth of them, by a checksum of the id, is held out of training."""
    learn_from = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), learn_from)
