"""Toxicity by a support vector machine over gapped subsequences of characters.

Two pieces of text are alike when they share runs of four letters in the same order,
whether adjacent or with up to three other characters between them, which count less the
wider they are spread.  So an insult is still recognised with letters inserted, replaced
or spaced out ("gr.ub.wit", "grubb wit").  The kernel is approximated from a bounded number
of landmark passages (Nystroem's method), in whose span a linear machine is trained.

Labels belong to whole documents, but an insult takes one passage.  Training therefore
starts from words that set toxic documents apart, and goes on with counterexamples: the
passages of harmless documents that the machine so far takes for the worst.

A trained machine is one weight per subsequence, so scoring a text means adding up
looked-up weights within each passage: its cost grows with the text's length alone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.quality import Logistic, fit, sigmoid
from cardmart.session import save_table

LETTERS = 4
SYMBOL_BITS = 5
CODES = 1 << (LETTERS * SYMBOL_BITS)
BOUNDARY = (1 << SYMBOL_BITS) - 1
# A subsequence spans at most so many characters after its first, and loses this factor for each one skipped.
REACH = 6
DECAY = 0.6
GAPS = [(0, *rest) for rest in combinations(range(1, REACH + 1), LETTERS - 1)]
# A passage holds the subsequences that start at so many adjacent characters.
PASSAGE = 12
# Texts are read in slices of so many characters, which overlap by a passage.
SLICE = 100_000

LABELLED_SAMPLE = 5000
# The sample is small but takes time to score, so it is dealt over more tasks than its size asks for.
SAMPLE_PARTS = 24
LANDMARKS = 400
ROUNDS = 1
COST = 0.1
# So many of a document's worst passages decide about it.
WORST = 3
# A word sets toxic documents apart from so many standard errors on.
LEAST_EXCESS = 5
HARMLESS_WORDS = 6000


@cache
def symbol_table() -> np.ndarray:
    """A small symbol for every UTF-16 code unit: base letters without accents or case, one for all that is no letter."""
    table = np.full(1 << 16, BOUNDARY, np.int32)
    for code in range(1 << 16):
        letter = unicodedata.normalize("NFKC", chr(code)).lower()[:1]
        if letter.isalpha():
            table[code] = ord(letter) - ord("a") if "a" <= letter <= "z" else 26 + ord(letter) % (BOUNDARY - 26)
    return table


def symbols(text: str) -> np.ndarray:
    """The text's symbols between boundaries, long enough to hold one passage."""
    codes = symbol_table()[np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)]
    return np.concatenate([[BOUNDARY], codes, np.full(PASSAGE + REACH, BOUNDARY)]).astype(np.int32)


def subsequences(row: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For every choice of gaps: the code of the subsequence starting at each position, and its weight."""
    size = len(row) - REACH
    shifted = [[row[gap:gap + size] << (SYMBOL_BITS * (LETTERS - 1 - place)) for gap in range(REACH + 1)]
               for place in range(LETTERS)]
    for gaps in GAPS:
        codes = shifted[0][0] | shifted[1][gaps[1]]
        codes |= shifted[2][gaps[2]]
        codes |= shifted[3][gaps[3]]
        yield codes, DECAY ** (gaps[-1] - LETTERS + 1)


def passage_scores(row: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of the weights in the passage from each position on."""
    total = np.zeros(len(row) - REACH, np.float32)
    for codes, decay in subsequences(row):
        total += decay * weights[codes]
    summed = np.concatenate([[0], np.cumsum(total, dtype=np.float64)])
    return summed[PASSAGE:] - summed[:-PASSAGE]


def worst_passages(text: str, weights: np.ndarray, count: int = WORST) -> list[tuple[float, str]]:
    """The ``count`` highest-scoring passages that do not overlap, as (score, text); repeated if the text has fewer."""
    found = []
    for start in range(0, max(len(text), 1), SLICE):
        part = text[start:start + SLICE + PASSAGE + REACH]
        scores = passage_scores(symbols(part), weights)
        for _ in range(count):
            at = int(scores.argmax())
            if scores[at] == -np.inf:
                break
            found.append((float(scores[at]), part[max(at - 1, 0):at - 1 + PASSAGE + REACH]))
            scores[max(at - PASSAGE, 0):at + PASSAGE] = -np.inf
    found = sorted(found, reverse=True)[:count]
    return found + found[-1:] * (count - len(found))


def passage_codes(passage: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all subsequences of one passage, and their weights."""
    parts = [(codes[:PASSAGE], decay) for codes, decay in subsequences(symbols(passage)[:PASSAGE + REACH])]
    return np.concatenate([codes for codes, _ in parts]), np.repeat([decay for _, decay in parts], [len(c) for c, _ in parts])


class Landmarks:
    """Kernel values of passages against a fixed choice of them, each of those scaled to length one."""

    def __init__(self, passages: list[str]) -> None:
        own = [passage_codes(passage) for passage in passages]
        codes = np.unique(np.concatenate([codes for codes, _ in own]))
        # Runs of white space and punctuation say nothing.
        boundaries = sum((codes >> SYMBOL_BITS * place) & BOUNDARY == BOUNDARY for place in range(LETTERS))
        self.codes = np.append(codes[boundaries < 2], CODES)
        self.table = np.zeros((len(self.codes), len(passages)), np.float32)
        for column, (codes, weights) in enumerate(own):
            rows, weights = self.known(codes, weights)
            np.add.at(self.table[:, column], rows, weights)
        self.table /= np.maximum(np.sqrt((self.table ** 2).sum(axis=0)), 1)

    def known(self, codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = self.codes.searchsorted(codes)
        held = self.codes[rows] == codes
        return rows[held], weights[held]

    def kernel(self, passages: list[str]) -> np.ndarray:
        found = (self.known(*passage_codes(passage)) for passage in passages)
        return np.stack([weights @ self.table[rows] for rows, weights in found])


def fit_machine(rows: np.ndarray, toxic: np.ndarray, cost: float = COST, steps: int = 20) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method; the rarer class weighs more."""
    design = np.hstack([rows, np.ones((len(rows), 1))])
    side = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, cost * np.sqrt((~toxic).sum() / max(toxic.sum(), 1)), cost)
    ridge = np.eye(design.shape[1])
    ridge[-1, -1] = 1e-4
    answer = np.zeros(design.shape[1])
    for _ in range(steps):
        inside = side * (design @ answer) < 1
        weighted = (design[inside] * weight[inside, None]).T
        new = np.linalg.solve(ridge + weighted @ design[inside], weighted @ side[inside])
        if np.allclose(new, answer, atol=1e-6):
            break
        answer = new
    return answer[:-1]


def train_weights(toxic: list[str], harmless: list[str]) -> np.ndarray:
    """The weight of every subsequence, learned from passages of both kinds, the most important first."""
    half = min(len(toxic), LANDMARKS // 2)
    landmarks = Landmarks(toxic[:half] + harmless[:LANDMARKS - half])
    values, vectors = np.linalg.eigh((landmarks.table.T @ landmarks.table).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-3 * values[-1]))
    answer = fit_machine(landmarks.kernel(toxic + harmless) @ whiten, np.arange(len(toxic) + len(harmless)) < len(toxic))
    weights = np.zeros(CODES, np.float32)
    weights[landmarks.codes[:-1]] = landmarks.table[:-1] @ (whiten @ answer)
    return weights


class ToxicityModel(NamedTuple):
    """Subsequence weights, and what a document's worst passages say about the whole."""

    weights: np.ndarray
    verdict: Logistic

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows = np.array([[score for score, _ in worst_passages(text or "", self.weights)] for text in texts])
        return sigmoid(self.verdict.logit(rows))


def marked_passages(sample: DataFrame, weights: np.ndarray) -> list:
    """Each sample document's label with the scores and texts of its worst passages, in the order of the texts' hashes."""

    @F.pandas_udf("array<struct<score: double, passage: string>>")
    def worst(texts: pd.Series) -> pd.Series:
        return pd.Series([worst_passages(text, weights) for text in texts])

    return (sample.select(F.xxhash64("text").alias("key"), "toxic", worst("text").alias("worst")).orderBy("key", "toxic").collect())


def first_examples(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Words that occur in far more toxic documents than chance would have it, and a random choice of the others."""
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).head()
    if not 0 < toxic < total:
        return [], []
    share = toxic / total
    words = sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    counts = (words.where(F.char_length("word").between(1, PASSAGE + REACH)).groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")))
    counts = save_table(counts.withColumn("excess", (F.col("n_toxic") - F.col("n") * share)
                                          / F.sqrt(F.col("n") * share * (1 - share))), "word-counts")
    telling = counts.where(F.col("excess") >= LEAST_EXCESS).orderBy(F.desc("excess"), "word").limit(LANDMARKS // 2)
    others = counts.where("excess < 1 AND n_toxic < n").orderBy(F.xxhash64("word"), "word").limit(HARMLESS_WORDS)
    return [row["word"] for row in telling.collect()], [row["word"] for row in others.collect()]


def train(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED_SAMPLE) -> ToxicityModel | None:
    """Train on at most ``labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has columns doc_id and toxic (0 or 1).  Of documents with the same
    text one is used.  Returns None if the labels are all alike or no word sets
    the toxic documents apart.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled))
    # The sample is bounded, so its ids fit on every executor.
    chosen = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id")
    sample = save_table(chosen.groupBy("text").agg(F.max("toxic").alias("toxic")).repartition(SAMPLE_PARTS), "toxicity-sample")
    toxic, harmless = first_examples(sample)
    if not toxic:
        return None
    weights = train_weights(toxic, harmless)
    for _ in range(ROUNDS):
        worst = {passage["passage"]: passage["score"] for row in marked_passages(sample, weights) if not row["toxic"]
                 for passage in row["worst"]}
        harmless = [*sorted(worst, key=lambda passage: (-worst[passage], passage)), *harmless]
        weights = train_weights(toxic, harmless)
    rows = marked_passages(sample, weights)
    scores = np.array([[passage["score"] for passage in row["worst"]] for row in rows])
    return ToxicityModel(weights, fit(scores, np.array([row["toxic"] for row in rows], np.float64), ridge=1.0))


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """The chance that a whole text is toxic, from 0 to 1; a NULL text counts as empty, and without a model all get 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return scored(text)


def score_documents(documents: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """doc_id, score and ``predicted`` (1 from a score of ``least`` on, else 0) of every row of ``documents``."""
    model = train(documents, labels)
    scored = documents.select("doc_id", toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Is the document one of the third that training never sees the label of?"""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
