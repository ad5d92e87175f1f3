"""Catalogue, price bars, item ranks and loan streams against direct computations."""

import os

import numpy as np
import pandas as pd
import pytest
from conftest import assert_same
from pyspark.sql import functions as F

from yardstick.plans import lending, music, web
from yardstick.streaming import loan_stream


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_ranks_match_sql(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(web.category_item_ranks(spark, base), web.CATEGORY_ITEM_RANKS_SQL, base)


def test_catalogue_keeps_each_track_once(spark, small, tmp_path):
    names = spark.createDataFrame([("['A b', 'C']",), ("[]",), (None,), ("['D''Arc']",)], "artists string")
    assert [r[0] for r in names.select(music.first_artist()).collect()] == ["A b", "", "Unknown", "DArc"]
    tracks = music.typed_tracks(spark.read.parquet(f"{small}/tracks.parquet"))
    music.write_catalogue(tracks, str(tmp_path))
    again = music.write_catalogue(tracks.where("year % 2 = 0").withColumn("title", F.lit("new")), str(tmp_path))
    assert again.count() == tracks.count() and again.where("title = 'new'").count() == tracks.where("year % 2 = 0").count()
    assert again.dropna(subset=[c for c in again.columns if c not in ("title", "album")]).count() == again.count()


def test_similar_tracks_match_all_pairs(spark, medium):
    raw = pd.read_parquet(f"{medium}/tracks.parquet")
    x = raw[music.ALIKE_BY].fillna(0).to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    got = music.similar_tracks(spark, medium).toPandas().sort_values(["track_id", "rank"])
    niche = np.flatnonzero(raw.genre.isin(music.NICHE_GENRES))
    assert got.track_id.nunique() == raw.featured.sum()
    for track, rows in got.groupby("track_id"):
        own = raw.index[raw.id == track][0]
        others = niche[niche != own]
        assert np.allclose(rows.similarity, np.sort(x[others] @ x[own])[::-1][:5]) and list(rows["rank"]) == [1, 2, 3, 4, 5]


def test_published_messages_give_back_the_loan_book(spark, small):
    book = lending.clean_loan_book(spark, small)
    back = loan_stream.publish_loan_records(spark, small).select("id", F.from_json("value", book.schema).alias("r"))
    assert back.where("id = r.id").count() == back.count() == book.count()
    assert back.select("r.*").exceptAll(book).count() == 0


def test_loan_decisions_do_not_depend_on_files_or_status(spark, medium, tmp_path):
    loans = spark.read.parquet(f"{medium}/loan_applications.parquet")
    loan_stream.save_default_model(loans, str(tmp_path / "model"))
    changed = loans.withColumn("loan_status", F.lit("Current")).repartition(3)
    changed.write.parquet(str(tmp_path / "loan_applications.parquet"))
    for _ in range(2):  # the second run is a restart with nothing new
        loan_stream.run_loan_scoring(spark, str(tmp_path), str(tmp_path / "model"), str(tmp_path / "log"), str(tmp_path / "progress"),
                                     files_per_batch=1).awaitTermination()
    got = {r.id: r for r in spark.read.parquet(str(tmp_path / "log")).collect()}
    want = loan_stream.score_loan_stream(spark, medium).collect()
    newer = {r.id for r in loans.select("id", "issue_d").collect() if r.issue_d.endswith("2019")}
    assert {r.id for r in want} == got.keys() == newer and len(want) == len(newer)
    assert all(np.isclose(r.default_prob, got[r.id].default_prob) and (r.default_prob >= 0.5) == (r.decision == "deny") for r in want)
    known = {r.id: r.defaulted for r in lending.clean_loan_book(spark, medium).select("id", "defaulted").collect()}
    pairs = pd.DataFrame([(r.default_prob, known[r.id]) for r in want if r.id in known], columns=["p", "y"])
    ranks, bad = pairs.p.rank(), pairs.y.sum()
    assert (ranks[pairs.y == 1].sum() - bad * (bad + 1) / 2) / (bad * (len(pairs) - bad)) >= 0.6
