"""Deterministic random numbers derived from a seed and document ID, stable across reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RANDOM_INT_RANGE = 2**32


def seeded_random_int(seed: int, index: int = 0) -> Column:
    """Return integer ``index`` (0-7) of the SHA-256 of ``seed:doc_id``, below ``RANDOM_INT_RANGE``. A null ID hashes as empty."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("bigint")
