"""Language identification by a convolutional network over bytes.

The network reads fixed windows of ``WINDOW`` bytes: every byte has a learned vector,
filters of several widths slide over the window, each filter keeps its largest
response, and a softmax layer turns these into language probabilities.  It is trained
with numpy on a bounded sample of labelled texts and applied to every window of every
whole text; the windows' log-probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 24
BYTE_DIMS = 8
SAMPLE_PER_LANGUAGE = 800
EPOCHS = 5
BATCH = 64
WINDOWS_AT_ONCE = 512
UNDETERMINED = "und"


class Network(NamedTuple):
    """The weights: byte vectors, one filter bank per width, and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    banks: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def windows(text: str) -> np.ndarray:
    """The text's bytes in rows of ``WINDOW``, white space runs as one space, the last row filled with spaces.

    A last row that would be mostly filling is moved back to end with the text.
    """
    data = np.frombuffer(b" ".join(text.encode().split()), np.uint8)
    full = len(data) // WINDOW
    rows = data[:full * WINDOW].reshape(full, WINDOW)
    if len(data) % WINDOW == 0 and full:
        return rows
    last = data[-WINDOW:]
    return np.vstack([rows, np.pad(last, (0, WINDOW - len(last)), constant_values=32)])


def new_network(languages: list[str], seed: int = 0) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return Network(languages, draw(256, BYTE_DIMS), [draw(width, BYTE_DIMS, FILTERS) for width in WIDTHS],
                   draw(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))


def pooled(network: Network, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response in each window (at least 0), and where it is."""
    best, places = [], []
    for bank in network.banks:
        tables = network.vectors @ bank
        span = WINDOW - len(bank) + 1
        response = tables[0][rows[:, :span]]
        for offset in range(1, len(bank)):
            response += tables[offset][rows[:, offset:offset + span]]
        place = response.argmax(axis=1)
        places.append(place)
        best.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
    return np.maximum(np.hstack(best), 0), np.hstack(places)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def gradients(network: Network, rows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """The cross-entropy's gradient for the vectors, the banks, the output layer and its bias."""
    features, places = pooled(network, rows)
    error = np.exp(log_softmax(features @ network.output + network.bias))
    error[np.arange(len(rows)), targets] -= 1
    error /= len(rows)
    back = (error @ network.output.T) * (features > 0)
    vectors = np.zeros_like(network.vectors)
    banks = []
    each = np.arange(len(rows))[:, None]
    for i, bank in enumerate(network.banks):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        bank_gradient = np.empty_like(bank)
        for offset in range(len(bank)):
            read = rows[each, places[:, own] + offset]
            bank_gradient[offset] = np.einsum("nfd,nf->df", network.vectors[read], back[:, own])
            np.add.at(vectors, read.ravel(), (back[:, own, None] * bank[offset].T[None]).reshape(-1, BYTE_DIMS))
        banks.append(bank_gradient)
    return [vectors, *banks, features.T @ error, error.sum(axis=0)]


def train(samples: list[tuple[str, str]], epochs: int = EPOCHS, rate: float = 0.01, seed: int = 0) -> Network:
    """Fit a network to (text, language) samples with the Adam rule."""
    languages = sorted({language for _, language in samples})
    network = new_network(languages, seed)
    parts = [windows(text) for text, _ in samples]
    rows = np.vstack(parts)
    targets = np.repeat([languages.index(language) for _, language in samples], [len(part) for part in parts])
    weights = [network.vectors, *network.banks, network.output, network.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rng = np.random.default_rng(seed)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            chosen = order[start:start + BATCH]
            step += 1
            for weight, mean, square, slope in zip(weights, means, squares,
                                                   gradients(network, rows[chosen], targets[chosen])):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def probabilities(network: Network, texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's language probabilities, from all of its windows."""
    for text in texts:
        rows = windows(text)
        total = np.zeros(len(network.languages))
        for start in range(0, len(rows), WINDOWS_AT_ONCE):
            features, _ = pooled(network, rows[start:start + WINDOWS_AT_ONCE])
            total += log_softmax(features @ network.output + network.bias).sum(axis=0, dtype=np.float64)
        yield np.exp(log_softmax(total[None] / len(rows)))[0]


def labelled_sample(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Passages of at most ``per_language`` different labelled texts of each language, chosen by a hash of the text.

    A passage is up to four windows long and starts anywhere in its document.
    """
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.char_length("text") - 2 * WINDOW, F.lit(1)))
    labelled = (documents.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
                .withColumn("draw", F.xxhash64("text")))
    ranked = Window.partitionBy("lang").orderBy("draw")
    chosen = (labelled.select("lang", "draw").distinct().withColumn("rank", F.row_number().over(ranked))
              .where(F.col("rank") <= per_language).select("lang", "draw"))
    # The choice is bounded, so it fits on every executor; copies of a text give the same passage.
    return (labelled.join(F.broadcast(chosen), ["lang", "draw"])
            .select("lang", "draw", F.substring("text", place.cast("int") + 1, F.lit(4 * WINDOW)).alias("text"))
            .dropDuplicates(["lang", "draw"]).orderBy("lang", "draw").select("text", "lang"))


def identify(network: Network, text: Column) -> Column:
    """The text's most likely language and its probability.

    ``und`` with probability 0 for a text that is NULL or has no letter.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            answers = [(network.languages[int(p.argmax())], float(p.max())) for p in probabilities(network, list(texts))]
            yield pd.DataFrame(answers, columns=["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, identified(F.when(has_letter, text).otherwise(F.lit("a")))).otherwise(unknown)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A third of the documents, by a checksum of the id, is held out of training;
    those without an id are, too.  Without any labelled text all are ``und``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(True))
    sample = [(text, lang) for text, lang in labelled_sample(documents.where(~held_out)).collect()]
    answer = (identify(train(sample), F.col("text")) if sample else
              F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")))
    return (documents.select("doc_id", held_out.alias("held_out"), answer.alias("answer"))
            .select("doc_id", "held_out", "answer.*"))
