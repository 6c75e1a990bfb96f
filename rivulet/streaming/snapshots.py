"""Versioned snapshot tables: a small table rewritten per micro-batch, read at its latest complete version.

Version ``v`` is written only from the newest version below ``v``, so
rewriting a version after a replay gives the same content, and a reader that
picks the newest complete version (``_SUCCESS`` present) never sees a half
write.  Versions that this job wrote go two writes later, when readers are done with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.sources import fs


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._made: list[int] = []

    def versions(self) -> list[int]:
        out = []
        for name in fs.names(self.spark, self.path):
            if name.startswith("v=") and fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                try:
                    out.append(int(name[2:]))
                except ValueError:
                    continue
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, before: int | None = None) -> DataFrame:
        v = self.latest(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={v}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self._made = [v for v in self._made if v != version] + [version]
        while len(self._made) > 3:
            fs.remove_folder(self.spark, f"{self.path}/v={self._made.pop(0)}")
