"""Landing folders as streams: whole files in order of arrival, up to a size per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 30


def arriving_files(spark: SparkSession, landing_dir: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The rows of the folder's parquet files as a stream.

    A micro-batch takes all files that wait, in order of arrival, until they exceed
    ``batch_bytes``. So a backlog of many small files costs few batches. A job whose
    result depends on which file came first tells the files of a batch apart itself.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)
