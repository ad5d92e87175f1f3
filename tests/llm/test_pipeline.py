"""The stages of the corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, tmp_path):
    rng = random.Random(12)
    parts = "ka lo mi tu re san pel dor".split()

    def text(count):
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(count))

    item = text(20)
    rows = [(i, text(40) + (" vilewort" if i % 5 == 0 else ""), "aa" if i % 2 else "bb") for i in range(200)]
    rows += [(300, copied := text(80), "aa"), (301, copied, "aa"), (301, copied, "aa"), (None, copied, None),
             (302, text(30) + " " + item, "aa"), (303, None, "aa"), (304, "", None), (305, "12 34", "bb"), (None, text(30), "aa")]
    tables = {"documents": spark.createDataFrame([(*r, "s", 1, 0) for r in rows],
                                                 "doc_id long, text string, lang string, source string, n_chars long, _row int"),
              "labels": spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)] + [(None, 1, None)],
                                              "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    rows = docs.collect()
    clean = {i for i in range(200) if i % 5}
    assert {r.doc_id for r in rows} >= clean and not {r.doc_id for r in rows} & {302, 303, 304, 305, *range(0, 200, 5)}
    assert len([r for r in rows if r.doc_id in (300, 301) or r.doc_id is None]) == 2  # one copy, and the other text without id
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == len(rows) and encoded.where("size(ids) = 0").count() == 0
    # Every text is decoded again, and has a second segmentation that is no better and differs from the first.
    assert encoded.where("decodes AND second.score <= score AND second.ids != ids").count() == len(rows)


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "kalo mitu", None), (2, "12 34", None), (3, None, None), (4, "", None), (5, "schü", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table in (docs, docs.fillna("und", ["lang"])):
        assert sorted(r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, table, "").collect()) == [1, 5]


def test_long_texts_of_other_languages_go(spark):
    rng = random.Random(5)
    words = {"aa": "kalo mitu resan peldor tumika".split(), "bb": "schwirx grunz pfeif knarz brumm".split(), "cc": "жил был они всех ушёл".split(),
             "dd": "o'quay shelleigh wymm thoughx ewwe".split()}

    def text(lang, count):
        return " ".join(rng.choices(words[lang], k=count))

    rows = [(i, text(lang, rng.randint(60, 120)), lang) for i, lang in enumerate(["aa", "bb", "dd"] * 40)]
    rows += [(500, text("cc", 200), None), (501, text("cc", 3), None), (502, text("aa", 200), None), (503, "1 2 " * 200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()}
    assert kept == {*range(120), 501, 502}
