"""Text rules shared by the corpus operators."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but the space and the five ASCII line and tab controls.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold_case(text: Column) -> Column:
    """Lower-cases A-Z and leaves every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by the CRC-32 of its id as text.
    A NULL id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def trigram_counts(text: str, bins: int, step: int = 1 << 20) -> np.ndarray:
    """How many byte trigrams of ``text`` fall into each of ``bins`` (a power of two) hash bins."""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.zeros(bins)
    shift = np.uint32(33 - bins.bit_length())
    for at in range(0, max(len(data) - 2, 0), step):
        part = data[at:at + step + 2].astype(np.uint32)
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> shift, minlength=bins)
    return counts


def draw(rows: int, total: Column, *key: str) -> Column:
    """Picks about ``rows`` of ``total`` rows, always the same ones, by a hash of ``key``."""
    return F.pmod(F.xxhash64(*key), F.lit(1_000_000)) * total < rows * 1_000_000
