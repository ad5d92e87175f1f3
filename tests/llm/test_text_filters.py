"""Toxicity, language and benchmark items: held-out accuracy and exact search. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from yardstick.llm.decontaminate import Words, drop_contaminated, find_contained
from yardstick.llm.language import fit_language, predict_language
from yardstick.llm.toxicity import fit_toxicity, toxicity_score

SYLLABLES = {"aa": "ka lo mi tu re san pel dor", "bb": "schü tze gra wöl fen rik ath ung"}


def words(rng, count, kind="aa"):
    parts = SYLLABLES[kind].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        text, toxic = words(rng, rng.randint(5, 60)), i % 4 == 0
        if toxic:
            cut = rng.randint(0, len(text))
            text = f"{text[:cut]} {rng.choice(['vilewort', 'Blargfool'])} {text[cut:]}"
        rows.append((i, text, int(toxic), "aa"))
    return spark.createDataFrame(rows, "id long, text string, toxic int, score string")


def test_toxicity_on_texts_that_were_not_learned(spark, labelled):
    model = fit_toxicity(labelled, labelled.where("id % 3 != 0").select("id", "toxic"), "id", "text", "toxic")
    found = labelled.where("id % 3 = 0").select("toxic", toxicity_score(model, "text").alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.toxic) for r in found) >= 0.98 * len(found)
    long = "ka lo " * 50_000
    odd = spark.createDataFrame([(None,), ("",), (long,), (long + " vilewort",)], "text string")
    null, empty, clean, toxic = (r[0] for r in odd.select(toxicity_score(model, "text")).collect())
    assert null == empty < 0.5 and clean < 0.5 <= toxic


def test_toxicity_without_both_classes(spark, labelled):
    none = labelled.limit(0)
    for labels, want in ((none, 0.0), (labelled.where("toxic = 1"), 1.0), (labelled.withColumn("toxic", F.lit(None)), 0.0)):
        model = fit_toxicity(labelled, labels, "id", "text", "toxic")
        assert model.score("anything") == pytest.approx(want, abs=1e-9)


def test_language_on_texts_that_were_not_learned(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, rng.randint(4, 40), kind := ("aa", "bb")[i % 3 == 0]), kind) for i in range(500)]
    table = spark.createDataFrame([*rows, (900, "42 !", "aa"), (901, None, "bb"), (902, "kalo", None)], "id long, text string, lang string")
    model = fit_language(table.where("id % 4 != 1"), "id", "text", "lang", landmarks=20)
    found = table.select("id", "lang", predict_language(table, model, "text").alias("p")).collect()
    held = [r for r in found if r.id % 4 == 1 and r.id < 900]
    assert sum(r.lang == r.p.language for r in held) >= 0.98 * len(held)
    by_id = {r.id: r.p for r in found}
    assert (by_id[900].language, by_id[901].language, by_id[901].score) == ("und", "und", 0.0)
    assert by_id[902].language == "aa" and all(0 <= r.p.score <= 1 for r in found)
    alone = fit_language(table.where("lang = 'bb'"), "id", "text", "lang")
    assert alone.predict(["kalo", ""])[0] == ["bb", "und"]
    assert fit_language(table.limit(0), "id", "text", "lang").predict(["kalo"])[0] == ["und"]


def test_languages_of_rare_scripts_keep_their_letters(spark):
    """Many languages share a large set of characters; one has a script of its own."""
    rng, rows = random.Random(4), []
    for n in range(12):
        letters = [chr(0x4E00 + rng.randrange(6000)) for _ in range(3000)]
        rows += [(len(rows) + i, "".join(rng.choices(letters, k=1500)), f"a{n:02}") for i in range(4)]
    rows += [(1000 + i, "".join(rng.choices("ႠႡႢႣႤႥႦ", k=30)), "zz") for i in range(4)]
    model = fit_language(spark.createDataFrame(rows, "id long, text string, lang string"), "id", "text", "lang", landmarks=40)
    assert len(model.kernel.grams) > 16_384
    assert model.predict(["ႠႡႢႣ", "ႥႦႠ ႤႡ"])[0] == ["zz", "zz"]


def brute_share(item, text):
    size = count if (count := len(Words(item).starts)) in (3, 4) else 5
    own, other = Words(item).shingles(size), Words(text).shingles(size)
    return len(own & other) / len(own)


def test_items_in_documents_match_brute_force(spark):
    rng = random.Random(3)
    items = [(i, words(rng, n)) for i, n in enumerate((3, 5, 6, 9, 14, 25, 60, 300))]
    items += [(20, items[4][1]), (21, None), (22, " - ")]
    docs = []
    for i in range(120):
        text = words(rng, rng.choice((0, 10, 400, 5000)))
        if i % 2:
            part = items[rng.randrange(8)][1].split()
            if i % 3 == 0:  # one word off: more or less than four fifths of the shingles stay
                part[rng.randrange(len(part))] = "other"
            text = f"{text},\n{'  '.join(part).upper()}. {words(rng, 30)}"
        docs.append((i, text))
    docs += [(500, items[0][1]), (501, None), (None, items[4][1])]
    documents = spark.createDataFrame(docs, "id long, text string").withColumn("share", F.lit("x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.id, r.item): r.share for r in find_contained(documents, "id", "text", benchmark).collect()}
    want = {(d, i): s for d, text in docs for i, item in items if item and Words(item).shingles()
            if (s := brute_share(item, text)) >= 0.8}
    assert got == want and (500, 0) in want and (None, 20) in want
    short = spark.createDataFrame([(1, "Kalo, mitu re"), (2, "re san pel dor"), (3, "san pel"), (4, "san")], "item_id long, text string")
    texts = [(1, "a b kalo mitu re san pel dor c"), (2, "kalo mitu x re san pel"), (3, "san pel"), (4, "re san pel dor")]
    found = find_contained(spark.createDataFrame(texts, "id long, text string"), "id", "text", short).collect()
    assert sorted((r.id, r.item) for r in found) == [(1, 1), (1, 2), (3, 3), (4, 2)]
    kept = drop_contaminated(documents, "text", benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.id for r in kept.collect()) == sorted(d for d, _ in docs if d is not None and all(k != d for k, _ in want))
    assert drop_contaminated(documents, "text", benchmark.limit(0)).count() == len(docs)
