"""Music catalogue: typed track and sound-feature tables, little-known tracks that sound alike, and a map of moods."""

from __future__ import annotations

import time

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardstick.operators.ranks import exact_quantiles
from yardstick.operators.segmentation import best_kmeans
from yardstick.session import run_folder, stored
from yardstick.sources.batches import newest_versions, write_batch
from yardstick.sources.tables import read_table

TRACK_COLUMNS = ["track_id", "title", "album", "artist", "year", "explicit", "duration_ms"]
SOUND_DEFAULTS = {"acousticness": 0.0, "danceability": 0.0, "energy": 0.0, "instrumentalness": 0.0, "liveness": 0.0, "loudness": 0.0,
                  "speechiness": 0.0, "valence": 0.0, "tempo": 0.0, "key": -1, "mode": -1, "time_signature": 0.0}
ALIKE_BY = ["acousticness", "danceability", "energy", "valence", "tempo"]
NICHE_GENRES = ["Ambient", "Dub-Techno"]
MOOD_BY = ["acousticness", "danceability", "energy", "instrumentalness", "liveness", "speechiness", "valence", "tempo"]


def first_artist(artists: str = "artists"):
    """The first name of a text that looks like a list; 'Unknown' for null."""
    names = F.replace(F.regexp_replace(artists, r"^\[|\]$", ""), F.lit("'"), F.lit(""))
    return F.when(F.col(artists).isNull(), "Unknown").otherwise(F.trim(F.substring_index(names, ",", 1)))


def typed_tracks(raw: DataFrame) -> DataFrame:
    """One row per track with the first artist and defaults for missing values."""
    defaults = {"year": 0, "explicit": False, "duration_ms": 0, **SOUND_DEFAULTS}
    return raw.select(F.col("id").alias("track_id"), F.col("name").alias("title"), "album", first_artist().alias("artist"),
                      *[F.coalesce(c, F.lit(v).cast(raw.schema[c].dataType)).alias(c) for c, v in defaults.items()])


def write_catalogue(tracks: DataFrame, folder: str) -> DataFrame:
    """Write typed tracks to ``folder/tracks`` and ``folder/sounds`` and return both, joined.

    Each load lies in a folder of its own; a track that is loaded again takes its latest values."""
    load = time.time_ns()
    write_batch(tracks.select(*TRACK_COLUMNS), f"{folder}/tracks", load)
    write_batch(tracks.select("track_id", *SOUND_DEFAULTS), f"{folder}/sounds", load)
    spark = tracks.sparkSession
    return newest_versions(spark, f"{folder}/tracks", ["track_id"]).join(
        newest_versions(spark, f"{folder}/sounds", ["track_id"]), "track_id").select(*TRACK_COLUMNS, *SOUND_DEFAULTS)


def load_track_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Load the catalogue into new track and sound tables and return them joined."""
    return write_catalogue(typed_tracks(read_table(spark, base, "tracks")), run_folder(spark, "catalogue"))


def nearest_by_cosine(queries: DataFrame, items: DataFrame, key: str, cols: list[str], top: int, block: int = 100) -> DataFrame:
    """For each row of ``queries`` the ``top`` other rows of ``items`` with the highest cosine over ``cols``.

    The queries are a chosen few; they go to the items in blocks, so that the items are only scanned, and
    no more than ``top`` rows per query and task are shuffled. Ties go to the smaller key; a vector
    of zeros has similarity 0 to all."""
    norm = F.sqrt(sum(F.pow(F.col(c), 2) for c in cols))
    items = items.select(F.col(key).alias("similar_id"), *cols, norm.alias("_norm"))
    asked = [tuple(r) for r in queries.select(F.col(key), *[F.col(c).cast("double") for c in cols], norm).collect()]
    found = None
    for at in range(0, max(len(asked), 1), block):
        some = F.array(*[F.struct(F.lit(r[0]).alias("k"), *[F.lit(v).alias(f"q_{c}") for c, v in zip([*cols, "norm"], r[1:])])
                         for r in asked[at:at + block]]) if asked else F.array().cast(
            "array<struct<k:string," + ",".join(f"q_{c}:double" for c in [*cols, "norm"]) + ">>")
        pairs = items.withColumn("q", F.explode(some)).where(F.col("q.k") != F.col("similar_id"))
        dot = sum(F.col(c) * F.col(f"q.q_{c}") for c in cols)
        pairs = pairs.select(F.col("q.k").alias(key), "similar_id",
                             F.coalesce(F.try_divide(dot, F.col("_norm") * F.col("q.q_norm")), F.lit(0.0)).alias("similarity"))
        order = Window.partitionBy(key).orderBy(F.col("similarity").desc(), "similar_id")
        best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        found = best if found is None else found.unionAll(best)
    return found.select(key, "rank", "similar_id", "similarity")


def standard_scores(df: DataFrame, cols: list[str]) -> dict:
    """Each column less its mean over its population deviation; 0 where all values are equal."""
    moments = df.agg(*[f(c).alias(f"{n}_{c}") for c in cols for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    return {c: (F.col(c) - moments[f"mean_{c}"]) / moments[f"sd_{c}"] if moments[f"sd_{c}"] else F.lit(0.0) for c in cols}


def similar_tracks(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """Five tracks of niche genres that sound most like each featured track."""
    raw = read_table(spark, base, "tracks")
    tracks = typed_tracks(raw).select("track_id", *ALIKE_BY).join(raw.select(F.col("id").alias("track_id"), "genre", "featured"), "track_id")
    scaled = tracks.withColumns(standard_scores(tracks, ALIKE_BY))
    return nearest_by_cosine(scaled.where("featured"), scaled.where(F.col("genre").isin(NICHE_GENRES)), "track_id", ALIKE_BY, top)


def mood_name():
    """The first mood that fits a cluster's median sounds."""
    return (F.when((F.col("acousticness") > 0.6) & (F.col("energy") < 0.4), "Acoustic / Ambient / Chill")
            .when((F.col("energy") > 0.7) & (F.col("danceability") > 0.6), "High-Energy / Club / Pop")
            .when((F.col("instrumentalness") > 0.5) & (F.col("danceability") < 0.5), "Atmospheric / Classical")
            .otherwise("Mid-Tempo / Standard Band"))


def mood_map(tracks: DataFrame, moods: int = 4) -> DataFrame:
    """Mood cluster, its name and a place on a three-dimensional map for each typed track.

    The map's axes are the first principal components of the standardised sounds, found from their products summed over
    all tracks. Fewer different tracks than ``moods`` make fewer clusters; no tracks give no rows."""
    scores = {f"z_{c}": score for c, score in standard_scores(tracks, MOOD_BY).items()}
    z = list(scores)
    scaled = stored(tracks.select("track_id", *MOOD_BY).withColumns(scores), "track-sounds")
    products = scaled.agg(F.count("*"), *[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(z) for b in z[i:]]).first()
    if not products[0]:
        return scaled.select("track_id", F.lit(0).alias("cluster"), F.lit("").alias("mood"), *[F.lit(0.0).alias(a) for a in "xyz"])
    upper = np.zeros((len(z), len(z)))
    upper[np.triu_indices(len(z))] = products[1:]
    axes = np.linalg.eigh(upper, UPLO="U")[1][:, ::-1]
    places = [sum(F.col(c) * float(w) for c, w in zip(z, axes[:, i])).alias(a) for i, a in enumerate("xyz")]
    kinds = scaled.select(*z).distinct().limit(moods + 1).collect()
    if len(kinds) > moods:
        vectors = scaled.withColumn("z", array_to_vector(F.array(*z))).cache()
        placed = best_kmeans(vectors, moods, seed=5, iterations=100).transform(vectors).withColumnRenamed("segment_id", "cluster")
    else:  # each different track is a cluster of its own
        known = F.array(*[F.array(*[F.lit(v) for v in kind]) for kind in kinds])
        placed = scaled.withColumn("cluster", (F.array_position(known, F.array(*z)) - 1).cast("int"))
    sounds = placed.select("cluster", F.inline(F.array(*[F.struct(F.lit(c).alias("sound"), F.col(c).alias("value")) for c in MOOD_BY[:4]])))
    medians = exact_quantiles(sounds, ["cluster", "sound"], "value", {"median": 0.5})
    names = medians.groupBy("cluster").pivot("sound", MOOD_BY[:4]).agg(F.first("median")).select("cluster", mood_name().alias("mood"))
    return placed.select("track_id", "cluster", *places).join(names, "cluster").select("track_id", "cluster", "mood", *"xyz")


def track_mood_map(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue sorted into four moods by sound alone, with every track's place on a map."""
    return mood_map(typed_tracks(read_table(spark, base, "tracks")))
