"""Document quality by co-training two classifiers that see different things.

One classifier reads the content (byte trigrams and how much the wording repeats), the
other only the page's metadata (language, source, size, and the layout counts that a
crawler records).  Both start from a bounded sample of labelled documents.  In every
round each one labels the documents of a bounded unlabelled pool it is surest of, and
the other learns from them.  The two are then calibrated on labelled documents neither
has learned from, combined, and applied to every document.

Toxic documents are often well written, so they have a model of their own, co-trained in
the same way on labels for toxicity.  Its content classifier reads which whole words
occur, from a vocabulary of those that set labelled toxic documents apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.session import save_table

TRIGRAM_BUCKETS = 512
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8
LABELLED_SAMPLE = 5000
UNLABELLED_SAMPLE = 3000
ROUNDS = 4
TAUGHT_PER_ROUND = 300
SUREST = 0.95
# Toxic documents are few, so even a classifier that knows nothing is fairly sure that a document is not toxic.
SUREST_OF_TOXICITY = 0.99
TOXIC_CANDIDATES = 512
# A word counts as toxic from so many standard errors on; a document with so many such words is explained.
LEAST_EXCESS = 5
EXPLAINED = 3
WORD = re.compile(r"\w+")
FEATURES = T.StructType().add("content", T.BinaryType()).add("metadata", T.BinaryType())


def content_features(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    words = text.split()
    trigrams = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(23)
    counts = np.bincount(trigrams, minlength=TRIGRAM_BUCKETS)
    repeated = sum(map(str.__eq__, words, words[1:]))
    shape = [len(set(words)) / max(len(words), 1), repeated / max(len(words), 1), np.log1p(len(words)), sum(map(len, words)) / max(len(words), 1)]
    return np.concatenate([np.sqrt(counts / max(counts.sum(), 1)), shape]).astype(np.float32)


def metadata_features(text: str, lang: str | None, source: str | None) -> np.ndarray:
    lines = text.count("\n") + 1
    data = np.frombuffer(text.encode(), np.uint8)
    size = max(len(data), 1)
    kinds = [np.count_nonzero((data >= low) & (data <= high)) / size
             for low, high in ((65, 90), (48, 57), (33, 47), (58, 64), (91, 96), (123, 126))]
    one_hot = np.zeros(SOURCE_BUCKETS + LANGUAGE_BUCKETS)
    one_hot[sum((source or "").encode()) % SOURCE_BUCKETS] = 1
    one_hot[SOURCE_BUCKETS + sum((lang or "").encode()) % LANGUAGE_BUCKETS] = 1
    return np.concatenate([[np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines)], np.sqrt(kinds),
                           one_hot]).astype(np.float32)


def distinct_words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def word_features(text: str, vocabulary: dict[str, int]) -> np.ndarray:
    """Which words of the vocabulary occur in the text."""
    row = np.zeros(len(vocabulary), np.float32)
    row[[vocabulary[word] for word in distinct_words(text) if word in vocabulary]] = 1
    return row


@F.pandas_udf(T.ArrayType(T.StringType()))
def word_lists(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(distinct_words(text)) for text in texts])


@F.pandas_udf(FEATURES)
def both_views(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(content_features(text).tobytes(), metadata_features(text, lang, source).tobytes())
                         for text, lang, source in zip(texts, langs, sources)], columns=["content", "metadata"])


class Logistic(NamedTuple):
    """A logistic regression over standardized features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(rows: np.ndarray, targets: np.ndarray, ridge: float = 10.0, steps: int = 8) -> Logistic:
    """Newton's method with a ridge penalty on all weights but the constant."""
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    design = np.hstack([(rows - mean) / scale, np.ones((len(rows), 1))]).astype(np.float64)
    penalty = np.full(design.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        chance = sigmoid(design @ weights)
        slope = design.T @ (chance - targets) + penalty * weights
        curve = (design * (chance * (1 - chance) + 1e-6)[:, None]).T @ design + np.diag(penalty)
        weights = weights - np.linalg.solve(curve, slope)
    return Logistic(mean, scale, weights)


class CotrainedModel(NamedTuple):
    """The two classifiers, their calibrations, and the combination of the calibrated logits."""

    views: list[Logistic]
    calibrations: list[Logistic]
    combination: Logistic

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Columns: the combined probability of the label 1, then each view's."""
        logits = np.column_stack([calibration.logit(view.logit(own)[:, None])
                                  for view, calibration, own in zip(self.views, self.calibrations, rows)])
        return np.column_stack([sigmoid(self.combination.logit(logits)), sigmoid(logits)])


def cotrain(labelled: list[np.ndarray], targets: np.ndarray, pool: list[np.ndarray], rounds: int = ROUNDS,
            surest: float = SUREST) -> CotrainedModel:
    """Co-train on labelled rows and an unlabelled pool, each given as one feature array per view.

    Every fifth labelled row of each class is kept for the calibration.
    """
    kept = np.zeros(len(targets), bool)
    for answer in (0, 1):
        kept[np.flatnonzero(targets == answer)[::5]] = True
    known = [(rows[~kept], targets[~kept]) for rows in labelled]
    views = [fit(*own) for own in known]
    waiting = [np.ones(len(pool[0]), bool) for _ in views]
    for _ in range(rounds):
        for teacher, learner in ((0, 1), (1, 0)):
            chance = sigmoid(views[teacher].logit(pool[teacher]))
            sure = np.flatnonzero(waiting[learner] & (np.maximum(chance, 1 - chance) >= surest))
            taught = sure[np.argsort(-np.abs(chance[sure] - 0.5), kind="stable")][:TAUGHT_PER_ROUND]
            waiting[learner][taught] = False
            rows, answers = known[learner]
            known[learner] = np.vstack([rows, pool[learner][taught]]), np.append(answers, chance[taught] > 0.5)
        views = [fit(*own) for own in known]
    held = [view.logit(rows[kept])[:, None] for view, rows in zip(views, labelled)]
    calibrations = [fit(logits, targets[kept], ridge=1.0) for logits in held]
    calibrated = np.column_stack([c.logit(logits) for c, logits in zip(calibrations, held)])
    return CotrainedModel(views, calibrations, fit(calibrated, targets[kept], ridge=1.0))


class Grader(NamedTuple):
    """The models for quality and toxicity, each None if its labels taught nothing, and the latter's vocabulary."""

    quality: CotrainedModel | None
    toxicity: CotrainedModel | None
    vocabulary: dict[str, int]


def unpack(rows: list, column: str) -> np.ndarray:
    return np.stack([np.frombuffer(row[column], np.float32) for row in rows])


def toxic_candidates(sample: DataFrame, size: int = TOXIC_CANDIDATES) -> dict[str, int]:
    """The words whose share of toxic documents lies most standard errors above that of all labelled documents."""
    labelled = sample.where("toxic IS NOT NULL")
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).head()
    if not 0 < toxic < total:
        return {}
    share = toxic / total
    counts = (labelled.select("toxic", F.explode(word_lists("text")).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic")))
    excess = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = counts.where(excess >= LEAST_EXCESS).orderBy(excess.desc(), "word").limit(size).collect()
    return {row["word"]: i for i, row in enumerate(chosen)}


def cotrained(rows: list, label: str, views: list[str], surest: float) -> CotrainedModel | None:
    """A model of ``label``, with the rows that lack it as the pool; None with fewer than two rows of either class."""
    known = [row for row in rows if row[label] is not None]
    pool = [row for row in rows if row[label] is None] or known[:1]
    targets = np.array([row[label] for row in known], np.float64)
    if min((targets == answer).sum() for answer in (0, 1)) < 2:
        return None
    return cotrain([unpack(known, v) for v in views], targets, [unpack(pool, v) for v in views], surest=surest)


def telling_words(rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The columns of ``rows`` (does a word occur?) that explain the toxic ones, the most telling first.

    Toxic documents that the words so far explain no longer count, so that words
    which copies of one toxic document merely share are not taken for toxic.
    """
    counts, chosen = np.zeros(len(rows), int), []
    harmless = rows[targets == 0].sum(axis=0)
    while (open_rows := (targets == 1) & (counts < EXPLAINED)).any():
        toxic = rows[open_rows].sum(axis=0)
        share = open_rows.sum() / (open_rows.sum() + (targets == 0).sum())
        n = toxic + harmless
        excess = (toxic - n * share) / np.sqrt(np.maximum(n, 1) * share * (1 - share) + 1e-9)
        excess[chosen] = 0
        best = int(excess.argmax())
        if excess[best] < LEAST_EXCESS:
            break
        chosen.append(best)
        counts += rows[:, best] > 0
    return np.array(chosen, int)


def train_grader(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED_SAMPLE,
                 unlabelled: int = UNLABELLED_SAMPLE) -> Grader:
    """Train on at most ``labelled`` labelled and ``unlabelled`` other documents, chosen by a hash of the id."""
    if "toxic" not in labels.columns:
        labels = labels.withColumn("toxic", F.lit(None).cast("int"))
    graded = (labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic")))
    draw = F.xxhash64("doc_id", F.lit(17))
    known = graded.orderBy(draw, "doc_id").limit(labelled)
    others = (documents.select("doc_id").where("doc_id IS NOT NULL").join(graded, "doc_id", "left_anti").distinct()
              .orderBy(draw, "doc_id").limit(unlabelled))
    # Both samples are bounded, so their ids fit on every executor.
    chosen = F.broadcast(known.unionByName(others, allowMissingColumns=True))
    sample = save_table(documents.join(chosen, "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source", "quality", "toxic"), "graded-sample")
    candidates = toxic_candidates(sample)

    @F.pandas_udf("binary")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([word_features(text, candidates).tobytes() for text in texts], dtype=object)

    rows = sample.select("doc_id", "quality", "toxic", both_views("text", "lang", "source").alias("views"),
                         words("text").alias("words")).select("doc_id", "quality", "toxic", "views.*", "words").collect()
    rows = sorted({row["doc_id"]: row for row in rows}.values(), key=lambda row: row["doc_id"])
    toxicity, vocabulary = None, {}
    if candidates:
        labelled_rows = [row for row in rows if row["toxic"] is not None]
        chosen = telling_words(unpack(labelled_rows, "words"), np.array([row["toxic"] for row in labelled_rows]))
        names = list(candidates)
        vocabulary = {names[column]: i for i, column in enumerate(chosen)}
        described = [row.asDict() | {"words": np.frombuffer(row["words"], np.float32)[chosen].tobytes()} for row in rows]
        toxicity = cotrained(described, "toxic", ["words", "metadata"], SUREST_OF_TOXICITY) if vocabulary else None
    return Grader(cotrained(rows, "quality", ["content", "metadata"], SUREST), toxicity, vocabulary)


def document_scores(grader: Grader, text: Column, lang: Column, source: Column) -> Column:
    """A struct of the combined quality score and each view's, from 0 (poor) to 1 (good), and the chance of toxicity."""

    @F.pandas_udf("score double, content_score double, metadata_score double, toxic_score double")
    def scored(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, langs, sources in batches:
            metadata = np.stack([metadata_features(*row) for row in zip(texts, langs, sources)])
            scores = np.zeros((len(texts), 4))
            if grader.quality:
                scores[:, :3] = grader.quality.scores([np.stack([content_features(text) for text in texts]), metadata])
            if grader.toxicity:
                words = np.stack([word_features(text, grader.vocabulary) for text in texts])
                scores[:, 3] = grader.toxicity.scores([words, metadata])[:, 0]
            yield pd.DataFrame(scores, columns=["score", "content_score", "metadata_score", "toxic_score"])

    return scored(F.coalesce(text, F.lit("")), lang, source)


def grade_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5, most_toxic: float = 0.5) -> DataFrame:
    """``documents`` with score, content_score, metadata_score, toxic_score and ``accepted``.

    Accepted are documents with a score of ``least`` or more and a toxic_score
    below ``most_toxic``.  Without labels of both classes nothing can be learned:
    the scores concerned are NULL and reject no document.  A NULL text is graded
    as an empty one.
    """
    grader = train_grader(documents, labels)
    known = dict.fromkeys(["score", "content_score", "metadata_score"], grader.quality) | {"toxic_score": grader.toxicity}
    documents = documents.drop(*known, "accepted")
    graded = documents.withColumn("_grade", document_scores(grader, F.col("text"), F.col("lang"), F.col("source")))
    accepted = ((F.col("_grade.score") >= least if grader.quality else F.lit(True))
                & (F.col("_grade.toxic_score") < most_toxic if grader.toxicity else F.lit(True)))
    return graded.select(*[F.col(f"`{c}`") for c in documents.columns],
                         *[(F.col(f"_grade.{name}") if model else F.lit(None).cast("double")).alias(name)
                           for name, model in known.items()], accepted.alias("accepted"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that :func:`grade_documents` accepts, with their own columns as they are."""
    own = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    graded = grade_documents(documents.select("doc_id", "text", "lang", "source", own.alias("_own")), labels)
    return graded.where("accepted").select("_own.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality and toxicity of every document."""
    graded = grade_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/labels.parquet"))
    return graded.select("doc_id", "score", "content_score", "metadata_score", "toxic_score", "accepted")
