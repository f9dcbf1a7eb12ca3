"""A Spark data source that fetches JSON-array payloads from web endpoints.

``spark.read.format("json_api").schema(s).load(url)`` fetches one URL; with
``.option("urls", ...)``, a JSON list of URLs, each is fetched in its own task (so
the read scales with the number of endpoints).  The source yields one row per array
element, with the fields the schema names.  An HTTP error status fails the read.
"""

from __future__ import annotations

import json
import sys
import urllib.request
from typing import Iterator

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class JsonApiReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema = schema
        self.urls = json.loads(options["urls"]) if "urls" in options else [options["path"]] if "path" in options else []
        if not self.urls:
            raise ValueError("json_api needs at least one URL")
        self.timeout = float(options.get("timeout", "60"))

    def partitions(self):
        return [_UrlPartition(u) for u in self.urls]

    def read(self, partition) -> Iterator[tuple]:
        with urllib.request.urlopen(partition.url, timeout=self.timeout) as resp:
            status = getattr(resp, "status", None)
            if status is not None and status >= 400:
                raise OSError(f"HTTP {status} from {partition.url}")
            payload = json.load(resp)
        if isinstance(payload, dict):
            payload = [payload]
        names = [f.name for f in self.schema.fields]
        for item in payload:
            yield tuple(item.get(n) for n in names)


class JsonApiDataSource(DataSource):
    """Batch source ``json_api``: one task per URL, one row per JSON array element."""

    @classmethod
    def name(cls) -> str:
        return "json_api"

    def schema(self):
        raise ValueError("json_api needs an explicit schema")

    def reader(self, schema: StructType) -> DataSourceReader:
        return JsonApiReader(schema, self.options)


def scan_json_api(spark: SparkSession, urls: list[str], schema: StructType) -> DataFrame:
    """Fetch every URL's JSON array and return its elements as rows of ``schema``.

    The source's classes are shipped to the Python workers by value, so the
    workers need not be able to import this package.
    """
    if not urls:
        raise ValueError("no URL to fetch")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(JsonApiDataSource)
    return spark.read.format("json_api").schema(schema).option("urls", json.dumps(urls)).load()


def scan_saved_payload(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read saved payload files (each one JSON array) with ``schema``, one row per element.

    The multi-line JSON reader parses each file whole, so files are the unit
    of parallelism; a malformed file fails the read.
    """
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
