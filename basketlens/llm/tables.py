"""Reading corpus tables and cutting work into pieces of bounded size."""

from __future__ import annotations

import ctypes
import functools
import math
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def tidy(work):
    """Makes a task return its freed memory to the system, as Python workers outlive their tasks."""
    @functools.wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def crc_remainder(key: str, modulus: int) -> Column:
    """crc32 of the key written as text, modulo `modulus`: a split that any system can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def pieces(df: DataFrame, text: str, piece_bytes: int) -> int:
    """How many pieces of about `piece_bytes` the column `text` fills (at least 1)."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / piece_bytes))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A public tokenizer's definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
