"""A versioned table in hash buckets, of which a merge rewrites only those it touches.

A row's bucket follows from its key.  Every version is a list of buckets, each with the
folder that holds its rows, their number and a digest of their values.  A merge reads the
buckets that the delivery falls into, writes their new rows to a fresh folder, and then
commits a list that names the old folders for all others.  The commit is one file, so a
merge that fails leaves the version before in place, and all versions stay readable.

Merges into a table run one after the other.  They add rows or replace them, and every row
keeps the time of the merge that brought it.  So two versions differ only in rows merged
between them: these are looked up in the earlier version, in buckets whose digests differ.

The number of buckets is fixed when a table is first written; choose it so that one bucket
suits one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from cardmart.session import save_table

BUCKET = "_bucket"
MERGED_AT = "_merged_at"
VERSION_TIME = "%Y%m%dT%H%M%S%f"
# Rows of one key in a delivery from which on they are reduced before they are moved.
OFTEN = 10_000
VERSIONS = "version string, buckets array<struct<bucket: int, path: string, n_rows: long, digest: string>>"


class BucketedTable:
    """Rows of one ``schema`` under ``root``, at most one per ``key``.

    ``unseen`` columns are stored but do not count as a difference between versions.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, unseen: tuple[str, ...] = (),
                 buckets: int = 64) -> None:
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets
        self.columns = [column for column in schema.names if column not in unseen]
        self.stored = StructType([*schema.fields, StructField(MERGED_AT, TimestampType())])

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def entries(self, version: str | None = None) -> dict[int, Row]:
        """The buckets of a version, by default the latest; none before the first commit."""
        try:
            versions = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        chosen = versions.where(F.col("version") == version) if version else versions.orderBy(F.desc("version")).limit(1)
        rows = chosen.collect()
        if not rows:
            raise ValueError(f"no version {version} under {self.root}")
        return {entry["bucket"]: entry for entry in rows[0]["buckets"]}

    def rows_of(self, entries: list[Row]) -> DataFrame:
        if not entries:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*[entry["path"] for entry in entries])

    def read(self, version: str | None = None) -> DataFrame:
        return self.rows_of(list(self.entries(version).values())).select(*self.schema.names)

    def thinned(self, delivery: DataFrame, latest: Callable[..., DataFrame]) -> DataFrame:
        """The delivery with one row for each key that it repeats very often.

        All rows of a bucket go to one task, which such a key would overload.
        """
        often = save_table(delivery.groupBy(self.key).count().where(F.col("count") > OFTEN).select(self.key), "often")
        if often.isEmpty():
            return delivery
        return delivery.join(often, self.key, "left_anti").unionByName(latest(delivery.join(often, self.key, "left_semi")))

    def merge(self, delivery: DataFrame, latest: Callable[..., DataFrame]) -> str:
        """Merge delivered rows and commit the result; returns the new version.

        ``latest`` picks the row of each key that stays from stored and delivered rows
        together; further arguments name columns by which the rows are already dealt over
        tasks, so that they move only once.  If its choice does not depend on their order,
        merging a delivery twice changes nothing.
        """
        delivery = delivery.select(*self.schema.names, F.lit(dt.datetime.now(dt.timezone.utc)).alias(MERGED_AT))
        known = self.entries()
        touched = [row[0] for row in delivery.select(self.bucket()).distinct().collect()]
        stored = self.rows_of([known[bucket] for bucket in touched if bucket in known])
        rows = stored.unionByName(self.thinned(delivery, latest)).withColumn(BUCKET, self.bucket())
        folder = f"{self.root}/{uuid.uuid4().hex}"
        if touched:
            latest(rows.repartition(BUCKET), BUCKET).write.partitionBy(BUCKET).parquet(folder, compression="zstd")
            values = F.xxhash64(*self.columns)
            written = (self.spark.read.parquet(folder).groupBy(F.col(BUCKET).cast("int").alias("bucket"))
                       .agg(F.count("*").alias("n_rows"), F.concat_ws(" ", F.sum(values.cast("decimal(20,0)")), F.bit_xor(values)).alias("digest")))
            known |= {row["bucket"]: Row(bucket=row["bucket"], path=f"{folder}/{BUCKET}={row['bucket']}", n_rows=row["n_rows"],
                                         digest=row["digest"]) for row in written.collect()}
        version = f"{dt.datetime.now(dt.timezone.utc):{VERSION_TIME}}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([(version, list(known.values()))], VERSIONS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_versions")
        return version

    def changes(self, old: str, new: str) -> DataFrame:
        """What turns version ``old`` into version ``new``: one row per key that was inserted, deleted or updated.

        CHANGE says which; CHANGED_COLUMNS lists an update's differing columns and is NULL
        otherwise.  The other columns are the new row's, for a deletion the old one's.
        """
        earlier, later = sorted((old, new))
        before, after = self.entries(earlier), self.entries(later)
        differing = [bucket for bucket in before.keys() | after.keys()
                     if not (bucket in before and bucket in after and before[bucket]["n_rows"] == after[bucket]["n_rows"]
                             and before[bucket]["digest"] == after[bucket]["digest"])]
        stored, merged = (self.rows_of([side[bucket] for bucket in differing if bucket in side]) for side in (before, after))
        committed = dt.datetime.strptime(earlier.split("-")[0], VERSION_TIME).replace(tzinfo=dt.timezone.utc)
        # Rows stored without a time may have come with any merge.
        merged = merged.where(F.col(MERGED_AT).isNull() | (F.col(MERGED_AT) > F.lit(committed)))
        # Most merged rows are new, so keys are matched before whole rows of the earlier version are moved.
        keys = save_table(stored.select(self.key).join(merged.select(self.key), self.key, "left_semi"), "replaced-keys")
        replaced = save_table(stored.join(keys, self.key, "left_semi"), "replaced")
        first, second = ("was", "now") if earlier == old else ("now", "was")
        both = merged.select(self.key, F.struct(*self.columns).alias(second)).join(
            replaced.select(self.key, F.struct(*self.columns).alias(first)), self.key, "left")
        changed = F.filter(F.array(*[F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), c) for c in self.columns]),
                           lambda name: name.isNotNull())
        change = F.when(F.col("was").isNull(), "inserted").when(F.col("now").isNull(), "deleted").otherwise("updated")
        rows = both.select(change.alias("CHANGE"), F.when(change == "updated", changed).alias("CHANGED_COLUMNS"),
                           F.coalesce("now", "was").alias("row")).where("CHANGE != 'updated' OR size(CHANGED_COLUMNS) > 0")
        return rows.select(f"row.{self.key}", "CHANGE", "CHANGED_COLUMNS", *[f"row.{c}" for c in self.columns if c != self.key])
