"""Detect duplicate activities by fingerprinting their rows, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from switchback.functions.sql import alias_columns
from switchback.scratch import materialize


def fingerprint(*columns: str) -> str:
    """Return a SQL aggregate that identifies a set of distinct rows by its row count and a 128-bit hash.

    Partial aggregates merge in any order, so it scales to groups of any size. The probability of any collision
    among ten billion different sets is below 1e-18.
    """
    # Spark's hash functions skip nulls, which would make (null, 5) collide with (5, null).
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return f"struct(count(*) AS n, bit_xor(xxhash64(1, {hash_args})) AS high, bit_xor(xxhash64(2, {hash_args})) AS low)"


def find_duplicates(activities: DataFrame) -> DataFrame:
    """Add `original` and `n_copies`: the minimum `file_name` and the activity count for each `fingerprint`."""
    activities = materialize(activities, "fingerprints")
    groups = activities.groupBy("fingerprint").agg(
        *alias_columns(original="min(file_name)", n_copies="count(*)")
    )
    duplicate_groups = materialize(groups.filter("n_copies > 1"), "copies")
    return activities.join(duplicate_groups, "fingerprint", "left").selectExpr(
        "* EXCEPT (fingerprint, original, n_copies)",
        "coalesce(original, file_name) AS original",
        "coalesce(n_copies, 1) AS n_copies",
    )
