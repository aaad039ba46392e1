"""Repeatable train/test assignment from a seeded hash of a key.

A row's side depends only on its key: the first 8 hex digits of
MD5('<seed>:<key>') read as an unsigned integer, modulo 100, compared with
the training percentage.  No shuffle, no dependence on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def is_training(key: Column | str, train_percent: int = 80, seed: int = 42) -> Column:
    return split_bucket(key, seed) < F.lit(train_percent)
