"""Credit-risk feature engineering.

``clean_loans`` turns the raw loan book into typed origination columns and
a default label.  ``monthly_indicators`` builds the macro table as it was
known one month after each observation, and ``point_in_time_join`` attaches
it by issue month.  The feature transforms are pyspark.ml stages so that a
fitted pipeline (holding, for example, the training median income) is
saved once and reapplied unchanged to new rows.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.dates import parse_month_year

RESOLVED = ("Fully Paid", "Charged Off", "Default")
POLICY_PREFIX = "Does not meet the credit policy. Status:"
GRADES = "ABCDEFG"
# FICO score bucket edges (right-closed bins, lowest edge included).
FICO_EDGES = [0, 579, 619, 659, 699, 739, 779, 850]


def _number_before_percent(col: str):
    return F.regexp_extract(F.col(col), r"^\s*(-?[0-9]*\.?[0-9]+)\s*%?", 1).try_cast("double")


def emp_years(col: str = "emp_length"):
    """'< 1 year' → 0, 'N year(s)' → N, '10+ years' → 11, 'n/a' or null → null."""
    c = F.trim(F.col(col))
    n = (F.regexp_extract(c, r"^([0-9]+)", 1)).try_cast("int")
    return (F.when(c.startswith("<"), F.lit(0))
            .when(c.rlike(r"^[0-9]+\+"), n + 1)
            .when(c.rlike(r"^[0-9]+ years?$"), n)
            .otherwise(F.lit(None).cast("int")))


def status_core(col: str = "loan_status"):
    s = F.col(col)
    return F.when(s.startswith(POLICY_PREFIX), F.substr(s, F.lit(len(POLICY_PREFIX) + 1))).otherwise(s)


def typed_loans(raw: DataFrame) -> DataFrame:
    """All loans (exact repeats once, by id) with parsed columns, every status kept."""
    loans = raw.dropDuplicates(["id"])
    grade_idx = F.instr(F.lit(GRADES), F.col("grade")) - 1
    sub_idx = (F.instr(F.lit(GRADES), F.substring("sub_grade", 1, 1)) - 1) * 5 + \
        (F.substring("sub_grade", 2, 1)).try_cast("int") - 1
    return loans.withColumns({
        "issue_month": parse_month_year("issue_d"),
        "term_months": (F.regexp_extract("term", r"([0-9]+)", 1)).try_cast("int"),
        "int_rate_num": _number_before_percent("int_rate"),
        "revol_util_num": _number_before_percent("revol_util"),
        "grade_enc": F.when(grade_idx >= 0, grade_idx).cast("int"),
        "sub_grade_enc": F.when(sub_idx >= 0, sub_idx).cast("int"),
        "emp_years": emp_years(),
        "fico_score": (F.col("fico_range_low") + F.col("fico_range_high")) / 2.0,
        "resolved": status_core().isin(list(RESOLVED)),
        "defaulted": F.when(F.col("loan_status").endswith("Fully Paid"), 0).otherwise(1),
    })


CLEAN_COLUMNS = ["id", "applicant_id", "issue_month", "loan_amnt", "term_months", "int_rate", "installment",
                 "grade_enc", "sub_grade_enc", "emp_years", "home_ownership", "annual_inc", "verification_status",
                 "purpose", "addr_state", "dti", "fico_score", "revol_util", "defaulted"]


def clean_loans(raw: DataFrame) -> DataFrame:
    """Resolved loans with typed origination columns and the default label."""
    t = typed_loans(raw).where("resolved")
    return t.select(*[F.col("int_rate_num").alias("int_rate") if c == "int_rate"
                      else F.col("revol_util_num").alias("revol_util") if c == "revol_util"
                      else F.col(c) for c in CLEAN_COLUMNS])


INDICATORS = {"UNRATE": "unemployment_rate", "CPIAUCSL": "cpi", "FEDFUNDS": "fed_funds_rate"}


def latest_vintage(series: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Per (series, observation month) the value of the latest published vintage
    among non-null values (a month with only null values is missing)."""
    s = series.where(F.col("value").isNotNull())
    if ids:
        s = s.where(F.col("series_id").isin(ids))
    return s.groupBy("series_id", F.trunc("obs_date", "month").alias("obs_month")).agg(
        F.max_by("value", "realtime_start").alias("value"))


def monthly_indicators(series: DataFrame, lag_months: int = 1) -> DataFrame:
    """Indicators moved to their publication month (observation + lag) with
    the month-on-month unemployment change and the CPI year-on-year percent.
    Months lacking any of the five values are dropped."""
    latest = latest_vintage(series, list(INDICATORS))
    published = latest.withColumn("month", F.add_months("obs_month", lag_months))
    wide = published.groupBy("month").agg(*[
        F.max(F.when(F.col("series_id") == sid, F.col("value"))).alias(name) for sid, name in INDICATORS.items()])
    prev = wide.select(F.add_months("month", 1).alias("month"), F.col("unemployment_rate").alias("_u_prev"))
    year = wide.select(F.add_months("month", 12).alias("month"), F.col("cpi").alias("_cpi_prev"))
    out = wide.join(prev, "month", "left").join(year, "month", "left").select(
        "month", "unemployment_rate", "cpi", "fed_funds_rate",
        (F.col("unemployment_rate") - F.col("_u_prev")).alias("unemployment_mom_change"),
        (100.0 * (F.try_divide(F.col("cpi"), F.col("_cpi_prev")) - 1)).alias("cpi_yoy_pct"))
    return out.dropna()


def point_in_time_join(facts: DataFrame, indicators: DataFrame, date_col: str = "issue_month") -> DataFrame:
    """Inner join on month: each fact sees only indicators published by then.

    The indicator table has one row per month, so Spark broadcasts it when
    its (checked) size is under the broadcast threshold and shuffles otherwise.
    """
    return facts.join(indicators, F.trunc(facts[date_col], "month") == indicators["month"]).drop("month")


class _HasCols(Params):
    inputCols = Param(Params._dummy(), "inputCols", "input columns", typeConverter=TypeConverters.toListString)


class DebtBurdenModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies debt burden with the income median learned at fit time."""

    medianIncome = Param(Params._dummy(), "medianIncome", "fitted median annual income",
                         typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, medianIncome: float = 0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        median = float(self.getOrDefault(self.medianIncome))
        income = F.coalesce(F.col("annual_inc"), F.lit(median)) / 12.0
        income = F.when(income == 0, F.lit(1.0)).otherwise(income)
        burden = F.col("installment") / income
        clipped = F.when(burden.isNotNull(), F.least(F.greatest(burden, F.lit(0.0)), F.lit(5.0)))
        unemployment = F.coalesce(F.col("unemployment_rate"), F.lit(5.0))
        return df.withColumns({"debt_burden": clipped, "dti_x_unemployment": F.col("dti") * unemployment})


class DebtBurden(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Instalment over monthly income, clipped to [0, 5]; missing income takes the
    training median, zero monthly income becomes 1.  Also debt ratio × unemployment
    (missing unemployment counts as 5)."""

    def _fit(self, df: DataFrame) -> DebtBurdenModel:
        from yardstick.operators.ranks import exact_quantiles
        row = exact_quantiles(df, [], "annual_inc", {"median": 0.5}).first()
        median = row[0] if row is not None else None
        return DebtBurdenModel(medianIncome=float(median) if median is not None else 0.0)


class StaticFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Score bucket, employment stability and macro regime flags (no fitted state)."""

    def _transform(self, df: DataFrame) -> DataFrame:
        s = F.col("fico_score")
        bucket = F.when((s >= FICO_EDGES[0]) & (s <= FICO_EDGES[1]), F.lit(0))
        for i in range(1, len(FICO_EDGES) - 1):
            bucket = bucket.when((s > FICO_EDGES[i]) & (s <= FICO_EDGES[i + 1]), F.lit(i))
        years = F.coalesce(F.least(F.greatest(F.col("emp_years"), F.lit(0)), F.lit(10)), F.lit(0)) / 10.0
        stability = F.least(F.lit(1.0), years + F.when(F.col("verification_status") == "Verified", 0.15).otherwise(0.0))
        flag = lambda cond: F.when(cond, 1).otherwise(0)
        return df.withColumns({
            "fico_bucket": bucket.cast("int"),
            "employment_stability": stability,
            "low_rate": flag(F.col("fed_funds_rate") < 1),
            "high_rate": flag(F.col("fed_funds_rate") > 4),
            "high_unemployment": flag(F.col("unemployment_rate") > 7),
            "high_inflation": flag(F.col("cpi_yoy_pct") > 5),
        })


def feature_pipeline() -> Pipeline:
    """Burden (fitted) then static features; fit once, save, reuse."""
    return Pipeline(stages=[DebtBurden(), StaticFeatures()])


FEATURE_COLUMNS = ["id", "issue_month", "debt_burden", "dti_x_unemployment", "fico_bucket", "employment_stability",
                   "low_rate", "high_rate", "high_unemployment", "high_inflation", "defaulted"]


def one_hot(df: DataFrame, cols: list[str], drop_first: bool = False, levels: dict | None = None) -> DataFrame:
    """0/1 indicator columns ``<col>_<level>`` in sorted level order; with
    ``drop_first`` the first level is left out as the baseline.  ``levels``
    fixes the levels (for example those seen in training), so rows with an
    unseen level get all zeros; otherwise the distinct non-null levels are
    read from ``df`` (one small aggregate per column)."""
    levels = dict(levels or {})
    out = {}
    for c in cols:
        found = levels.get(c)
        if found is None:
            found = [r[0] for r in df.where(F.col(c).isNotNull()).select(c).distinct().collect()]
        ordered = sorted(found)
        for lv in ordered[1:] if drop_first else ordered:
            out[f"{c}_{lv}"] = F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0))
    return df.withColumns(out)


def map_categories(df: DataFrame, col: str, rules: list[tuple[str, str, str]], out: str,
                   default: str = "Other") -> DataFrame:
    """Label each row by the first matching rule on ``col`` (case-insensitive,
    trimmed): rules are (kind, pattern, label) with kind ``exact``, ``prefix``
    or ``keyword`` (substring).  Rows matching no rule get ``default``."""
    text = F.lower(F.trim(F.col(col)))
    label = F.lit(default)
    for kind, pattern, name in reversed(rules):
        p = pattern.lower()
        cond = {"exact": text == F.lit(p), "prefix": text.startswith(p), "keyword": text.contains(p)}[kind]
        label = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(label)
    return df.withColumn(out, label)
