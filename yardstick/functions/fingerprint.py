"""Row fingerprints for exact-duplicate removal on wide, nested rows.

Removing exact repeats of a wide nested row by grouping on every column
shuffles the whole row.  Instead we hash the full row twice with
independent 64-bit seeds (a 128-bit fingerprint, collision odds about
n^2 / 2^129) and group on the fingerprint plus the few columns a job keeps,
so the shuffle carries only what the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FP_COLS = ("_fp1", "_fp2")


def row_fingerprint(df: DataFrame) -> tuple[Column, Column]:
    cols = [F.col(f"`{c}`") for c in df.columns]
    return (F.xxhash64(F.lit("fingerprint-a"), *cols), F.xxhash64(F.lit("fingerprint-b"), *cols))


def with_fingerprint(df: DataFrame) -> DataFrame:
    a, b = row_fingerprint(df)
    return df.withColumns({FP_COLS[0]: a, FP_COLS[1]: b})


def distinct_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exact repeats kept once, projected to ``keep`` (all columns if None).

    The fingerprint is computed over the full input row before projection,
    so rows that differ only in dropped columns stay distinct.
    """
    fp = with_fingerprint(df)
    if keep is None:
        return df.dropDuplicates()
    return fp.select(*FP_COLS, *keep).dropDuplicates(list(FP_COLS)).drop(*FP_COLS)


def text_features(text: str, prefix: str = "text") -> dict[str, Column]:
    """Character count, whitespace-token count and a 64-bit id hashed from the
    text, as named column expressions (null text gives nulls)."""
    t = F.col(text)
    tokens = F.size(F.filter(F.split(F.trim(t), r"\s+"), lambda w: w != ""))
    return {f"{prefix}_chars": F.length(t), f"{prefix}_tokens": F.when(t.isNotNull(), tokens),
            f"{prefix}_id": F.when(t.isNotNull(), F.xxhash64(t))}
