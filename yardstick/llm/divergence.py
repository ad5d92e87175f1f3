"""How far the word use of each source departs from other sources of its language.

Crawls repeat texts, so equal texts of a language are first collapsed to one, with the number of copies
per source. Each distinct text is split into terms once, and its counts are added as often as it stands
in each source. Pairs of sources are then compared through the terms that they have: all terms that
one or both lack are settled by formulas over counts of counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yardstick.llm.storage import small_batches, store

ONE = 1_000_000_000  # probabilities are whole numbers of billionths

# Letters and everything beyond ASCII belong to terms; A-Z become a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _collapsed(rows: DataFrame) -> DataFrame:
    """(``lang``, ``text``, ``copies``): distinct texts of each language with (``source``, ``n``) pairs.

    Copies are counted by digest, so that whole texts are shuffled once, after each task has dropped its own repeats."""
    marked = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (marked.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies")))
    texts = marked.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(copies, ["lang", "digest"]).select("lang", F.col("text").cast("binary").alias("text"), "copies")


def _count_terms(batches: Iterator[pa.RecordBatch], most: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Counts of every term by language and source, and of the documents that have it; partial sums are
    sent on whenever there are more than ``most``."""
    counts, files = defaultdict(Counter), defaultdict(Counter)

    def partial() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            has = files[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                 pa.array(found.values(), pa.int64()), pa.array([has[t] for t in found], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()
        files.clear()

    for batch in batches:
        for lang, text, copies in zip(*(batch.column(i) for i in range(3)), strict=True):
            terms = text.as_py().translate(_TERM_BYTES).split()
            lang, once = lang.as_py(), set(terms)
            for copy in copies.as_py():
                group = lang, copy["source"]
                if copy["n"] == 1:
                    counts[group].update(terms)
                    files[group].update(once)
                else:
                    counts[group].update({t: k * copy["n"] for t, k in Counter(terms).items()})
                    files[group].update(dict.fromkeys(once, copy["n"]))
        if sum(map(len, counts.values())) > most:
            yield from partial()
    yield from partial()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed probability in billionths, rounded down, plus one; 0 where there are no terms."""
    scaled = (count + 1).cast("decimal(28,0)") * F.lit(ONE).cast("decimal(10,0)")
    return F.when(terms > 0, 1 + F.call_function("div", scaled, (total + terms).cast("decimal(28,0)"))).otherwise(F.lit(0).cast("long"))


def _gap(p: str, q: str) -> Column:
    """Squared difference over the second probability, rounded down."""
    return F.expr(f"CASE WHEN {q} > 0 THEN (({p} - {q}) * ({p} - {q})) div {q} ELSE 0L END")


def source_divergence(rows: DataFrame, lang: str, source: str, text: str, least: int = 3, top: int = 200) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) for every source of every language.

    Part ``pair`` ranks all other sources of the language by how far this one departs from them, summed over
    all terms that at least ``least`` documents of the language have. Part ``term`` holds the ``top`` terms that
    this source overuses most against the whole language. Nulls count as empty strings; sources without any
    term take part in pairs, where a language without terms gives 0. Repeated rows each count."""
    small_batches(rows.sparkSession, 500)
    blank = F.lit("")
    rows = rows.select(*[F.coalesce(F.col(c).cast("string"), blank).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    partial = _collapsed(rows).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves the sums of each source, those of the language and the choice of terms.
    of_term = Window.partitionBy("lang", "term")
    counts = partial.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("all_n"), F.sum("docs").over(of_term).alias("docs"),
                           (F.min("source").over(of_term) == F.col("source")).alias("first"))
    counts = store(counts.where(F.col("docs") >= least).drop("docs"), "kept-counts")
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, zero).alias(c) for c in ("terms", "total", "lang_total")]))
    groups = store(groups.withColumn("none", _share(zero, F.col("total"), F.col("terms"))), "sources")
    used = store(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all_n"), F.col("lang_total"), F.col("terms")).alias("q")), "term-shares")

    overused = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = overused.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    pairs = _pair_gaps(used, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)


def _pair_gaps(used: DataFrame, groups: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``) for all ordered pairs of sources of a language.

    Each pair starts as if neither source had any term; then come the terms that one side has, by their
    distinct probabilities, and a correction for the terms that both have."""
    a = groups.select("lang", F.col("source").alias("a"), F.col("none").alias("a0"), "terms")
    b = groups.select("lang", F.col("source").alias("b"), F.col("none").alias("b0"))
    pairs = a.join(b, "lang").where("a != b")
    levels = store(used.groupBy("lang", "source", "p").agg(F.count("*").alias("times")), "share-levels")
    none = _gap("a0", "b0")
    parts = [
        pairs.select("lang", "a", "b", (F.col("terms") * none).alias("value")),
        pairs.join(levels.withColumnRenamed("source", "a"), ["lang", "a"]).select(
            "lang", "a", "b", (F.col("times") * (_gap("p", "b0") - none)).alias("value")),
        pairs.join(levels.withColumnRenamed("source", "b"), ["lang", "b"]).select(
            "lang", "a", "b", (F.col("times") * (_gap("a0", "p") - none)).alias("value")),
    ]
    left = used.select("lang", "term", F.col("source").alias("a"), F.col("none").alias("a0"), F.col("p").alias("ap"))
    right = used.select("lang", "term", F.col("source").alias("b"), F.col("none").alias("b0"), F.col("p").alias("bp"))
    shared = left.join(right, ["lang", "term"]).where("a < b").groupBy("lang", "a", "b").agg(
        F.sum(_gap("ap", "bp") - _gap("ap", "b0") - _gap("a0", "bp") + _gap("a0", "b0")).alias("there"),
        F.sum(_gap("bp", "ap") - _gap("bp", "a0") - _gap("b0", "ap") + _gap("b0", "a0")).alias("back"))
    both_ways = F.explode(F.array(F.struct("a", "b", F.col("there").alias("value")),
                                  F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("back").alias("value"))))
    parts.append(shared.select("lang", both_ways.alias("pair")).select("lang", "pair.*"))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))
