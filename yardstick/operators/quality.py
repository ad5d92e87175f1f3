"""Data-quality checks.  Each returns one-row DataFrames of (check, value, passed).

Checks never raise on bad data: they report, so later jobs are not blocked.
Every check is one aggregate (or one anti-join) over its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row(df: DataFrame, name: str, value, passed) -> DataFrame:
    return df.select(F.lit(name).alias("check"), value.cast("double").alias("value"),
                     passed.alias("passed"))


def check_references(child: DataFrame, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct non-null child keys missing from the parent; passes at zero."""
    orphans = (child.select(key).where(F.col(key).isNotNull()).distinct()
               .join(parent.select(key), key, "left_anti"))
    counted = orphans.agg(F.count("*").alias("n"))
    return _row(counted, name, F.col("n"), F.col("n") == 0)


def check_date_range(df: DataFrame, col: str, lo: str, hi: str, name: str, fmt: str | None = None) -> DataFrame:
    """Values that are null, unparseable or outside [lo, hi]; passes at zero.

    ``fmt`` parses text dates (for example 'yyyyMMdd'); date columns are used as is.
    """
    value = F.col(col)
    parsed = F.try_to_timestamp(value.cast("string"), F.lit(fmt)).cast("date") if fmt else value.cast("date")
    strict = parsed.isNotNull() & (F.date_format(parsed, fmt) == value) if fmt else parsed.isNotNull()
    bad = ~strict | (parsed < F.lit(lo).cast("date")) | (parsed > F.lit(hi).cast("date"))
    counted = df.agg(F.count_if(F.coalesce(bad, F.lit(True))).alias("n"))
    return _row(counted, name, F.col("n"), F.col("n") == 0)


def check_duplicates(df: DataFrame, keys: list[str] | None, name: str) -> DataFrame:
    """Rows beyond the first per key (whole row when ``keys`` is None); passes at zero."""
    cols = keys or df.columns
    if keys is None:
        from yardstick.functions.fingerprint import FP_COLS, with_fingerprint
        grouped = with_fingerprint(df).groupBy(*FP_COLS).agg(F.count("*").alias("c"))
    else:
        grouped = df.groupBy(*cols).agg(F.count("*").alias("c"))
    counted = grouped.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("n"))
    return _row(counted, name, F.col("n"), F.col("n") == 0)


def null_shares(df: DataFrame, ignore=()) -> DataFrame:
    """One row per column: null count and share, from a single aggregate."""
    cols = [c for c in df.columns if c not in ignore]
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols])
    stacked = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing")) for c in cols])))
    return stacked.select("column", "missing", "_rows")


def check_null_rates(df: DataFrame, threshold: float, name: str, ignore=()) -> DataFrame:
    """Largest null share over the columns; passes if at most the threshold.

    An empty table has share 0 and passes.
    """
    shares = null_shares(df, ignore).select(
        F.coalesce(F.try_divide(F.col("missing").cast("double"), F.col("_rows")), F.lit(0.0)).alias("s"))
    worst = shares.agg(F.coalesce(F.max("s"), F.lit(0.0)).alias("v"))
    return _row(worst, name, F.col("v"), F.col("v") <= threshold)


def union_checks(checks: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, checks)


def missing_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent per column, plus '*any*' for rows with any null."""
    cols = df.columns
    any_null = reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNull() for c in cols])
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols],
                 F.count_if(any_null).alias("*any*"))
    names = cols + ["*any*"]
    stacked = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("missing")) for c in names])))
    return stacked.select("column", "missing",
                          (100.0 * F.try_divide(F.col("missing").cast("double"), F.col("_rows"))).alias("missing_pct"))


def check_assignments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Unknown experiments, unknown arm labels and repeated assignments.

    Labels must match one of the experiment's variants exactly (case and
    spaces included).  A (user, experiment) pair is repeated when its rows
    hold more than one distinct (variant, assignment_date).
    """
    exp = experiments.select("experiment_id", "variants")
    tagged = assignments.join(exp, "experiment_id", "left")
    counts = tagged.agg(
        F.count_if(F.col("variants").isNull()).alias("unknown_experiment"),
        F.count_if(F.col("variants").isNotNull() & ~F.array_contains("variants", F.col("variant"))).alias("unknown_variant"),
    )
    repeated = (assignments.select("user_pseudo_id", "experiment_id", "variant", "assignment_date").distinct()
                .groupBy("user_pseudo_id", "experiment_id").agg(F.count("*").alias("c"))
                .agg(F.count_if(F.col("c") > 1).alias("repeated_assignment")))
    # Both sides are single-row aggregates; joining on a constant key pairs them.
    one = counts.withColumn("_k", F.lit(1)).join(repeated.withColumn("_k", F.lit(1)), "_k")
    stacked = one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
        for c in ("unknown_experiment", "unknown_variant", "repeated_assignment")])))
    return stacked.withColumn("passed", F.col("violations") == 0)


def clean_and_dedupe(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Trim and title-case the text columns ``cols`` (inner runs of spaces to one),
    then drop exact duplicate rows.  Returns (clean rows, one-row report of
    rows in, rows out and rows removed)."""
    def title(c):
        words = F.split(F.regexp_replace(F.trim(F.col(c)), r"\s+", " "), " ")
        cased = F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                                  F.lower(F.substr(w, F.lit(2))))), " ")
        return F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(cased).alias(c)

    cleaned = df.select(*[title(c) if c in cols else F.col(c) for c in df.columns]).distinct()
    rows_in = df.agg(F.count("*").alias("rows_in")).withColumn("_k", F.lit(1))
    rows_out = cleaned.agg(F.count("*").alias("rows_out")).withColumn("_k", F.lit(1))
    report = rows_in.join(rows_out, "_k").select(
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"))
    return cleaned, report


def validate_records(df: DataFrame, fields: dict, required: dict, defaults: dict) -> DataFrame:
    """Check model inputs against a feature contract, one row at a time.

    ``fields`` maps each input name to the expression that reads it; inputs in
    ``required`` must be present and satisfy their condition (a function of
    the value column), inputs in ``defaults`` take that value when missing;
    other inputs pass through (extra inputs are allowed).  Adds one column
    per field (defaults filled) and ``violations``: the array of broken rules
    (``<name>_missing`` or ``<name>_out_of_bounds``), empty for an accepted row.
    """
    out = {}
    rules = []
    for name, expr in fields.items():
        value = expr.cast("double")
        if name in defaults:
            value = F.coalesce(value, F.lit(float(defaults[name])))
        out[name] = value
        if name in required:
            rules.append(F.when(expr.isNull(), F.lit(f"{name}_missing")))
            rules.append(F.when(expr.isNotNull() & ~required[name](expr.cast("double")), F.lit(f"{name}_out_of_bounds")))
    with_fields = df.withColumns(out)
    broken = F.filter(F.array(*rules), lambda r: r.isNotNull()) if rules else F.array().cast("array<string>")
    return with_fields.withColumn("violations", broken)
