"""Licence notices and word use of sources, against slow direct versions on made-up texts."""

import random
import re
from collections import Counter

from yardstick.llm.divergence import source_divergence
from yardstick.llm.jobs import document_licences, source_term_divergence
from yardstick.llm.licences import NOTICES, find_notices

STATED = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def slow_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    found = []
    for phrase in phrases:
        parts = phrase.split()
        found += [(i, phrase) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    return len(words), sorted(found)


def licence_texts():
    rng = random.Random(8)
    words = ["under", "the", "MIT", "license", "License,", "apache", "version", "2", "2.0", "cc", "BY-", "nc", "é", "mit", "K"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    return [*texts, None, "", "...", "under the mit license", "Under the MIT License under the mit license",
            "CC BY-NC cc by-nc-sa\x00cc/by/nc", "mitmit license", "the mit license " * 3000 + "under the mit license", "Apache License, Version 2.0",
            "GNU General Public License, version 3.", NOTICES[1].text.upper()]


def test_places_of_notices(spark):
    texts = licence_texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, licence_words string")
    got = {r.id: r for r in find_notices(table, "text").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, places = slow_places(text, [n.phrase for n in NOTICES])
        assert got[i].licence_words == words
        assert sorted((n.start, n.phrase) for n in got[i].licence_notices) == places
    assert [n.share for n in got[len(texts) - 1].licence_notices] == [1.0]
    assert find_notices(table.where("id < 0"), "text").count() == 0


def test_licence_job(spark, tmp_path):
    texts = licence_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_licences(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words, places = slow_places(text, STATED)
        starts = [s for s, _ in places]
        labels = {STATED[p] for _, p in places}
        assert got[i][:6] == (i, words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        found = set(filter(None, got[i].labels.split(",")))
        assert labels <= found and 0 <= got[i].score <= 1 and (got[i].score > 0) == bool(found)
    assert got[len(texts) - 2].labels == "gpl-3"


def slow_divergence(rows, least=3, top=200):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(t))) for la, s, t in rows if la == lang]
        files = Counter(t for _, terms in docs for t in set(terms))
        kept = {t for t, n in files.items() if n >= least}
        counts = {s: Counter() for s, _ in docs}
        for s, terms in docs:
            counts[s].update(t for t in terms if t in kept)

        def shares(found, kept=kept):
            return {t: 1 + 10 ** 9 * (found[t] + 1) // (found.total() + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in counts if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda i: (i[0], i[1].encode()))
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items[:most], 1)]
    return sorted(out)


def source_rows():
    rng = random.Random(12)
    words = ["Ab", "ab", "c", "É", "é", "d-e", "f9g", "h", "K", "zz", "😀", *(f"w{chr(97 + i)}" for i in range(26))]
    texts = [" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 30))) for _ in range(60)]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", None, ""]), rng.choice(texts)) for _ in range(200)]
    return rows + [("en", "a", texts[0])] * 300 + [("en", "b", texts[0])] * 5 + [("fr", "a", "solo"), ("fr", "b", None), ("en", "silent", "12 34"),
                                                                                  ("en", None, None)]


def test_divergence_of_sources(spark, tmp_path):
    rows = source_rows()
    table = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "lang string, source string, text string, doc_id long, item string")
    table.repartition(6).write.parquet(str(tmp_path / "documents.parquet"))
    want = slow_divergence(rows)
    assert sorted(tuple(r) for r in source_term_divergence(spark, str(tmp_path)).collect()) == want
    short = slow_divergence(rows, least=20, top=3)
    assert sorted(tuple(r) for r in source_divergence(table, "lang", "source", "text", least=20, top=3).collect()) == short
    assert source_divergence(table.where("doc_id < 0"), "lang", "source", "text").count() == 0
