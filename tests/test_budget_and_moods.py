"""The best split of a media budget and the mood map of tracks, against direct searches."""

import numpy as np
import pandas as pd

from yardstick.operators.mediamix import best_budget_split
from yardstick.plans import music


def test_no_other_split_of_the_budget_expects_more(spark):
    # Made-up spend: two markets, three channels that work, and one that was never used.
    rows = [("n", "a", 100.0, 100.0, 80.0, 9.0), ("n", "b", 40.0, 40.0, 30.0, 20.0), ("n", "c", 60.0, 60.0, 200.0, 5.0),
            ("s", "a", 20.0, 20.0, 10.0, 0.0), ("s", "b", 0.0, 20.0, 25.0, 20.0), ("s", "c", 0.0, 0.0, None, 3.0), ("s", "unused", 0.0, 0.0, None, 0.0)]
    panel = spark.createDataFrame(rows, "market string, channel string, spend double, carried double, half double, effect double")
    got = best_budget_split(panel, "channel", "spend", "carried", "half", "effect").toPandas().set_index("channel")
    spend = {"a": 120.0, "b": 40.0, "c": 60.0}

    def expected(channel, percent):
        factor = percent / 100 * 220 / spend[channel]
        return sum(e * c * factor / (c * factor + h) for _, n, _, c, h, e in rows if n == channel and c)

    curve = {c: [expected(c, p) for p in range(101)] for c in spend}
    best = max(curve["a"][i] + curve["b"][j] + curve["c"][100 - i - j] for i in range(101) for j in range(101 - i))
    assert got.planned_percent.sum() == 100 and np.isclose(got.planned_sessions.sum(), best)
    for c in spend:
        assert np.isclose(got.planned_sessions[c], curve[c][got.planned_percent[c]]) and np.isclose(got.spend[c], spend[c])
        assert np.isclose(got.sessions[c], expected(c, spend[c] / 2.2)) and np.isclose(got.planned_spend[c], 2.2 * got.planned_percent[c])
    assert list(got.loc["unused"]) == [0, 0, 0, 0, 0]
    idle = best_budget_split(panel.where("channel = 'unused'"), "channel", "spend", "carried", "half", "effect").collect()
    assert [tuple(r) for r in idle] == [("unused", 0.0, 0.0, 0, 0.0, 0.0)]


def test_moods_are_compact_and_named_by_their_medians(spark, small):
    raw = pd.read_parquet(f"{small}/tracks.parquet").set_index("id")[music.MOOD_BY].fillna(0.0)
    got = music.track_mood_map(spark, small).toPandas().set_index("track_id").loc[raw.index]
    z = ((raw - raw.mean()) / raw.std(ddof=0)).to_numpy()
    means = np.array([z[got.cluster == c].mean(axis=0) for c in range(4)])
    distances = ((z[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == got.cluster).mean() >= 0.99
    costs = []
    for seed in range(10):
        centres = z[np.random.default_rng(seed).choice(len(z), 4, replace=False)]
        for _ in range(100):
            nearest = ((z[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([z[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(4)])
        costs.append(((z - centres[nearest]) ** 2).sum())
    assert distances[np.arange(len(z)), got.cluster].sum() <= 1.05 * min(costs)
    axes = np.linalg.svd(z, full_matrices=False)[2]
    assert np.allclose(np.abs(got[["x", "y", "z"]]), np.abs(z @ axes[:3].T), atol=1e-6)
    for _, rows in raw.groupby(got.cluster):
        m = rows.median()
        want = ("Acoustic / Ambient / Chill" if m.acousticness > 0.6 and m.energy < 0.4 else
                "High-Energy / Club / Pop" if m.energy > 0.7 and m.danceability > 0.6 else
                "Atmospheric / Classical" if m.instrumentalness > 0.5 and m.danceability < 0.5 else "Mid-Tempo / Standard Band")
        assert set(got.mood[rows.index]) == {want}


def test_few_or_no_tracks(spark, small):
    tracks = music.typed_tracks(spark.read.parquet(f"{small}/tracks.parquet"))
    one = music.mood_map(tracks.limit(1)).collect()
    assert len(one) == 1 and one[0].cluster == 0 and (one[0].x, one[0].y, one[0].z) == (0, 0, 0)
    two = tracks.orderBy("track_id").limit(2)
    placed = music.mood_map(two.unionAll(two)).select("track_id", "cluster").distinct().collect()
    assert len(placed) == 2 and {r.cluster for r in placed} == {0, 1}
    assert music.mood_map(tracks.where("false")).count() == 0
