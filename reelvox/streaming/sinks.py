"""An idempotent sink for running aggregates, with periodic snapshots.

``foreachBatch`` receives each micro-batch's rows (updated aggregates, or a
batch's winners in a merge) and writes them to ``<path>/log/batch=<id>`` with
overwrite. A batch replayed after a restart rewrites the same folder with the
same rows, so nothing is counted twice.

The current table combines, per key, the rows of all batches: by default the
row of the latest batch wins (running aggregates in update mode); a merge can
pass its own rule. Every ``snapshot_every`` batches the current table is also
written to ``<path>/snapshot/batch=<id>``; readers then combine the latest
snapshot with the batches after it only, and partition pruning skips the older
batch folders, so reads stay bounded however long the stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpdateLog:
    def __init__(self, path: str, keys: Sequence[str], schema: str,
                 combine: Callable[[DataFrame], DataFrame] | None = None, snapshot_every: int = 50):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.combine = combine or self._latest_batch
        self.snapshot_every = snapshot_every

    def _latest_batch(self, logged: DataFrame) -> DataFrame:
        values = [c for c in logged.columns if c not in self.keys and c != "batch"]
        best = F.max(F.struct("batch", *values)).alias("_best")
        return logged.groupBy(*self.keys).agg(best).select(
            *self.keys, *[F.col(f"_best.{c}").alias(c) for c in values])

    def _read(self, spark: SparkSession, part: str) -> DataFrame | None:
        try:
            return spark.read.schema(f"{self.schema}, batch BIGINT").parquet(os.path.join(self.path, part))
        except AnalysisException:
            return None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(self.path, "log", f"batch={batch_id}"))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            spark = batch.sparkSession
            (self.current(spark, upto=batch_id).write.mode("overwrite")
             .parquet(os.path.join(self.path, "snapshot", f"batch={batch_id}")))

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The current table (as of batch ``upto`` when given)."""
        logged = self._read(spark, "log")
        if logged is None:
            return spark.createDataFrame([], self.schema)
        if upto is not None:
            logged = logged.filter(F.col("batch") <= upto)
        snapshots = self._read(spark, "snapshot")
        if snapshots is not None:
            if upto is not None:
                snapshots = snapshots.filter(F.col("batch") <= upto)
            latest = snapshots.agg(F.max("batch")).first()[0]
            if latest is not None:
                logged = (snapshots.filter(F.col("batch") == latest)
                          .unionByName(logged.filter(F.col("batch") > latest)))
        columns = spark.createDataFrame([], self.schema).columns
        return self.combine(logged).select(*columns)
