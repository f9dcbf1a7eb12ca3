"""Personal data in documents replaced by consistent look-alikes.

Entities and their keyed replacements are described in ``entities``.  Over the whole
corpus, one person's phone keeps one replacement in every document, and no two
entities share one: the distinct entities are gathered, and where a replacement
equals another entity's or an entity that really occurs, that entity is given
another permutation and at last a longer value, until none collides.  Only these few
exceptions are joined back to their documents; every other replacement is computed where
the text is.  Known given names, which many documents share, are a bounded list, so their
exceptions go to every worker instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.llm.entities import NAMES, detect, render, surrogate
from cardmart.session import save_table

ENTITY = T.StructType().add("kind", T.StringType()).add("canonical", T.StringType())


@F.pandas_udf(T.ArrayType(ENTITY))
def distinct_entities(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": kind, "canonical": canonical}
                       for kind, canonical in sorted({(e.kind, e.canonical) for e in detect(text)})]
                      for text in texts])


def surrogates(secret: bytes):
    """A column function: the replacement of (kind, canonical) at an attempt."""

    @F.pandas_udf("string")
    def replacement(kinds: pd.Series, canonicals: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(*row[:2], secret, row[2]) for row in zip(kinds, canonicals, attempts)], dtype=object)

    return replacement


def resolve_collisions(entities: DataFrame, secret: bytes) -> DataFrame:
    """Those distinct entities that need another attempt than the first, as (kind, canonical, attempt).

    Of several entities with one replacement the smallest keeps it, unless it occurs as an entity itself.
    """
    replacement = surrogates(secret)
    real = entities.select("kind", F.col("canonical").alias("replacement"), F.lit(True).alias("real"))
    tried = entities.withColumn("attempt", F.lit(0))
    while True:
        named = save_table(tried.withColumn("replacement", replacement("kind", "canonical", "attempt")), "replacements")
        owners = named.groupBy("kind", "replacement").agg(F.min("canonical").alias("owner"), F.count("*").alias("n"))
        owners = owners.join(real, ["kind", "replacement"], "left").where(F.col("real") | (F.col("n") > 1))
        judged = save_table(named.join(owners, ["kind", "replacement"], "left").withColumn(
            "moves", F.coalesce(F.col("real") | (F.col("owner") != F.col("canonical")), F.col("owner").isNotNull()
                                & (F.col("owner") != F.col("canonical")))), "judged")
        if judged.where("moves").isEmpty():
            return judged.where("attempt > 0").select("kind", "canonical", "attempt")
        tried = judged.select("kind", "canonical", (F.col("attempt") + F.col("moves").cast("int")).alias("attempt"))


def replace_entities(secret: bytes, common: dict[tuple[str, str], int]):
    """A column function: the text with replaced entities and their number, given the text's exceptions.

    ``common`` has the attempts of exceptions that hold for all texts.
    """

    @F.pandas_udf("text string, n_entities long")
    def replaced(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, exceptions in batches:
            rows = []
            for text, special in zip(texts, exceptions):
                own = {(e["kind"], e["canonical"]): e["attempt"] for e in special} if special is not None else {}
                attempts = common | own if own else common
                entities = detect(text)
                parts, done = [], 0
                for start, end, kind, canonical in entities:
                    new = surrogate(kind, canonical, secret, attempts.get((kind, canonical), 0))
                    parts += [text[done:start], render(text[start:end], kind, new)]
                    done = end
                rows.append(("".join(parts) + text[done:] if entities else text, len(entities)))
            yield pd.DataFrame(rows, columns=["text", "n_entities"])

    return replaced


def replaced_texts(documents: DataFrame, secret: bytes) -> DataFrame:
    """``documents`` and a column ``_new``, a struct of the text with replacements and its number of entities."""
    text_id: Column = F.xxhash64("text")
    mentioned = save_table(documents.select(text_id.alias("_text_id"), distinct_entities("text").alias("e"))
                           .where(F.size("e") > 0).select("_text_id", F.inline("e")).distinct(), "entities")
    moved = resolve_collisions(mentioned.select("kind", "canonical").distinct(), secret)
    known_name = (F.col("kind") == "name") & F.col("canonical").isin(list(NAMES))
    common = {(row["kind"], row["canonical"]): row["attempt"] for row in moved.where(known_name).collect()}
    exceptions = (mentioned.join(moved.where(~known_name), ["kind", "canonical"]).groupBy("_text_id")
                  .agg(F.collect_list(F.struct("kind", "canonical", "attempt")).alias("_exceptions")))
    exceptions = save_table(exceptions, "exceptions")
    return (documents.withColumn("_text_id", text_id).join(exceptions, "_text_id", "left")
            .withColumn("_new", replace_entities(secret, common)("text", "_exceptions")).drop("_text_id", "_exceptions"))


def with_surrogates(documents: DataFrame, secret: bytes) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and the number of entities as ``n_entities``.

    The same secret gives the same replacements.  NULL and empty texts stay as
    they are, with 0 entities; all other columns and repeated rows are kept.
    """
    return replaced_texts(documents, secret).select(*[F.col("_new.text").alias("text") if c == "text" else F.col(f"`{c}`")
                                                      for c in documents.columns if c != "n_entities"], F.col("_new.n_entities"))


def without_personal_data(documents: DataFrame, secret: bytes) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, ``n_chars`` (if there) brought up to date, and nothing else changed."""
    new = {"text": F.col("_new.text"), "n_chars": F.when(F.col("_new.n_entities") > 0, F.char_length("_new.text").cast("long"))
           .otherwise(F.col("n_chars")) if "n_chars" in documents.columns else None}
    return replaced_texts(documents, secret).select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in documents.columns])


def masked_documents(spark: SparkSession, folder: str, secret: bytes = b"change this key per release") -> DataFrame:
    """All documents with personal data replaced."""
    return with_surrogates(spark.read.parquet(f"{folder}/documents.parquet"), secret)
