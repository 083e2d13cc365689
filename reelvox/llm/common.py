"""Table access, stored intermediate results and word hashing shared by the operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from reelvox.session import fresh_dir, shared_dir

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it on shared storage, where it outlives its executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def store_table(df: DataFrame, *name: str) -> DataFrame:
    """Like ``store``, in compressed columns, for results as large as the corpus."""
    path = fresh_dir(df.sparkSession, *name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every white-space separated word, and its 64-bit hash."""
    inside = np.concatenate(([False], ~_SPACE[np.frombuffer(text, np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # split() of bytes parts at the same six characters as _SPACE.
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64, len(edges) // 2)
    return edges[::2], edges[1::2], hashes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))
