"""Where jobs keep the tables they write.

Layers (bronze, silver, gold, quarantine, ...) are folders of Parquet tables
under one root. The root defaults to the session's ``spark.sql.warehouse.dir``
(shared storage on a cluster), with one namespace per source dataset so that
loads from different sources never overwrite each other.

Jobs that run at once share a store. Each therefore writes a build of its own,
``<root>/builds/<build>/<layer>/<table>``, which nothing changes afterwards, and
publishes it last by adding one empty file. Readers find the newest published
build once and read all its layers, so they never meet a half-written table.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Label of builds whose tables replace earlier ones of the same names.
TABLES = "tables"
#: Codec of stored tables. It halves hashes written as hex digits, which the default one leaves as they are.
COMPRESSION = "zstd"


def _namespace(source_dir: str) -> str:
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(source_dir.rstrip("/"))) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{name}-{digest}"


class TableStore:
    """Parquet tables addressed by layer and name under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> TableStore:
        """The store that holds everything built from ``source_dir``."""
        base = spark.conf.get("spark.sql.warehouse.dir")
        return cls(spark, f"{base.rstrip('/')}/caudal/{_namespace(source_dir)}")

    def new_build(self) -> TableStore:
        """A store for one build; its name sorts by time."""
        return TableStore(self.spark, f"{self.root}/builds/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def _folder(self, path: str):
        """The file system of ``path`` and the path in its terms."""
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def publish(self, label: str, build: TableStore) -> None:
        """Make ``build`` visible under ``label``; builds published at once don't undo each other."""
        fs, marker = self._folder(f"{self.root}/published/{label}/{os.path.basename(build.root)}")
        fs.create(marker, True).close()

    def all_published(self, label: str) -> list[TableStore]:
        """The builds published under ``label``, oldest first."""
        fs, folder = self._folder(f"{self.root}/published/{label}")
        names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
        return [TableStore(self.spark, f"{self.root}/builds/{name}") for name in names]

    def published(self, label: str) -> TableStore | None:
        """The newest build published under ``label``, if any."""
        builds = self.all_published(label)
        return builds[-1] if builds else None

    def live(self, layer: str, name: str) -> TableStore:
        """The build that holds the newest published version of table ``layer/name``.

        A build replaces the tables it holds; others stay as they were.
        """
        for build in reversed(self.all_published(TABLES)):
            if build.exists(layer, name):
                return build
        raise LookupError(f"no published table {layer}/{name} under {self.root}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Replace table ``layer/name`` with ``df``."""
        path = self.path(layer, name)
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, layer: str, name: str) -> str:
        path = self.path(layer, name)
        df.write.mode("append").option("compression", COMPRESSION).parquet(path)
        return path

    def read(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(layer, name))
        return df.select(*columns) if columns else df

    def exists(self, layer: str, name: str) -> bool:
        fs, jpath = self._folder(self.path(layer, name))
        return fs.exists(jpath)

    def remove_own(self, path: str) -> None:
        """Delete a staging folder this store created during the current job."""
        if not path.startswith(f"{self.root}/_staging/"):
            raise ValueError(f"refusing to remove {path}: not a staging folder of this store")
        fs, jpath = self._folder(path)
        fs.delete(jpath, True)

    def bronze_source(self) -> str:
        """The bronze layer folder, laid out as a source folder
        (``<table>.parquet``), so every job can read the tables loaded here."""
        return self.path("bronze", "").rstrip("/")

    def bronze_table(self, table: str) -> str:
        """Name under the bronze layer of a bronze table."""
        return f"{table}.parquet"

    def checkpoint_dir(self, name: str) -> str:
        """Folder for streaming progress of job ``name``.

        Under the cluster's ``spark.checkpoint.dir`` when one is set, else
        beside the tables.
        """
        base = self.spark.conf.get("spark.checkpoint.dir", None)
        if base:
            return f"{base.rstrip('/')}/caudal/{os.path.basename(self.root)}/{name}"
        return f"{self.root}/_checkpoints/{name}"
