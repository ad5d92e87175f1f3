"""Exact round trips of token files, archives and pieces, and the layout of pages. All rows are made up for the tests."""

import gc
import hashlib
import io
import os
import random
import time
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from yardstick.llm.html_text import render, visible_text
from yardstick.llm.jobs import document_pieces
from yardstick.llm.pieces import PieceModel, best_segmentations, decoded_text
from yardstick.llm.token_files import read_tokens, write_tokens
from yardstick.llm.warc import pack_record, read_archives, read_records, write_archives

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", None, " ", "\n\n a  b\t", "it's x''s don't 'll", "naïve Ünïcode — “quotes” ½ 日本𐍈", "<|endoftext|> is text",
         "a" * 30_000, "word " * 20_000, "\x85\xa0 \x1c end", "ΑΒΓ привет 12ab34", "<0x0A> </s>"]


def test_tokens_read_back_from_files(spark):
    rng = random.Random(8)
    texts = TEXTS + ["".join(rng.choice("aeiou str.,'\n19É") for _ in range(rng.randint(0, 300))) for _ in range(100)]
    rows = [(i * 3 % 112, t, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, start string").repartition(5)
    index = write_tokens(table, "id", "text", BYTES, end_id=2)
    got = {r.id: r for r in read_tokens(index).collect()}
    tokenizer, start = Tokenizer.from_file(BYTES), 0
    tokenizer.encode_special_tokens = True
    for key, text, _ in sorted(rows):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[key].start, got[key].n_tokens, np.frombuffer(got[key].ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    alone = read_tokens(index.where("id = 6")).head()
    assert alone.ids == got[6].ids
    assert read_tokens(write_tokens(table.limit(0), "id", "text", BYTES, end_id=2)).count() == 0


def test_archives_read_back(spark):
    long = "é" * 700
    rows = [(1, "http://a/1", long), (2, "http://a/2 x\r\n", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
            (7, "u", long + "!"), (8, "http://a/8", long), (None, "u", long)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, url string, html string, key int")
    got = {r.record_id: r for r in read_archives(write_archives(table, "id", "url", "html")).collect()}
    for key, _, html in rows:
        r, data = got[str(key)], (html or "").encode()
        revisit = key in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "8") if revisit else ("response", None))
        assert r.payload == (None if revisit else data) and r.digest_ok
    assert got["3"].target_uri is None and len(got) == len(rows)
    assert read_archives(write_archives(table.limit(0), "id", "url", "html")).count() == 0


def test_damaged_archives():
    rng = random.Random(9)
    records = [pack_record(i, "u", rng.randbytes(rng.choice((0, 10, 200_000))), None, "2025-01-01T00:00:00Z") for i in range(12)]
    assert [r["record_id"] for r in read_records(io.BytesIO(b"".join(records)))] == [str(i) for i in range(12)]
    with pytest.raises(EOFError):
        list(read_records(io.BytesIO(b"".join(records)[:-9])))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(zlib.compress(b"no record\r\n\r\n", wbits=31))))
    changed = zlib.decompress(pack_record(1, "u", b"payload", None, "d"), 31).replace(b"payload", b"pAyload")
    assert not next(read_records(io.BytesIO(zlib.compress(changed, wbits=31))))["digest_ok"]


def test_block_digests_are_checked():
    def ok(record, *changes):
        data = zlib.decompress(record, 31)
        for old, new in changes:
            assert old in data
            data = data.replace(old, new)
        return next(read_records(io.BytesIO(zlib.compress(data, wbits=31))))["digest_ok"]

    page, revisit = pack_record(1, "u", b"payload", None, "d"), pack_record(2, "u", b"payload", 1, "d")
    no_block, no_payload = (b"WARC-Block-Digest", b"X-B"), (b"WARC-Payload-Digest", b"X-P")
    damage = (b"200 OK", b"200 KO")
    assert ok(page) is ok(revisit) is ok(page, no_payload) is ok(page, no_block) is True
    assert ok(page, damage) is ok(revisit, damage) is ok(page, no_payload, damage) is False
    assert ok(page, no_block, no_payload) is ok(revisit, no_block) is None


def scores(text, known):
    """The scores of all segmentations, by trying every piece at the start."""
    return [0.0] if not text else [known[text[:k]] + s for k in range(1, len(text) + 1) if text[:k] in known
                                   for s in scores(text[k:], known)]


def test_segmentations_match_brute_force():
    with open(PIECES, "rb") as file:
        data = file.read()
    model, library = PieceModel(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    known = {library.id_to_piece(i): library.get_score(i) for i in range(259, library.vocab_size())}
    rng = random.Random(10)
    for n in (1, 2, 4):
        for _ in range(150):
            text = "".join(rng.choice("thean ,.dé") for _ in range(rng.randint(1, 9)))
            got, want = model.encode(text, n), sorted(scores("▁" + text.replace(" ", "▁"), known), reverse=True)
            assert [s for s, _ in got] == pytest.approx(want[:n]) and len({ids for _, ids in got}) == len(got)
            ids = pa.array([np.frombuffer(x, "<i4") for _, x in got], pa.list_(pa.int32()))
            assert model.decode(ids).to_pylist() == [text] * len(got)


def test_pieces_decode_to_the_text(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, text string")
    found = table.withColumn("best", best_segmentations(spark, "text", PIECES, n=3))
    rows = found.select("id", "text", "best", decoded_text(spark, found.best[0]["ids"], PIECES).alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows)
    assert all(a.score >= b.score for r in rows for a, b in zip(r.best, r.best[1:]))
    assert table.limit(0).select(best_segmentations(spark, "text", PIECES)).count() == 0


def test_page_layout():
    page = """<html><head><title>no</title><style>p{}</style></head><body>a <b>b</b>
      c<p>one<p>two<br>three<ul><li>x<li>y<ol start=3><li>p<li>q</ol></ul>
      <table><caption>Cap</caption><tr><th>Name<th>N<tr><td>long name<td>5<tr><td colspan=2>wide<tr><td rowspan=2>r<td>1<tr><td>2</table>
      end<div hidden>no<p>no</div><div style="display: none">no</div><script>"<p>no"</script><pre>a  b\n  c</pre>&lt;&nbsp;&eacute;"""
    assert render(page) == ("a b c\n\none\n\ntwo\nthree\n\n- x\n- y\n  3. p\n  4. q\n\nCap\nName       N\nlong name  5\nwide\n"
                            "r          1\n           2\n\nend\n\na  b\n  c\n\n< é")


def test_odd_pages(spark):
    deep = "<div><b>" * 5000 + "x" + "<table><tr><td>" * 300 + "y"
    pages = [None, "", "plain", "</p></table><td>cell", "<p>a<!-- no", deep, "<li>one</ul></li>two"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").select(visible_text("html")).collect()]
    assert got[:4] == ["", "", "plain", "cell"] and got[4].startswith("a") and got[5].split() == ["x", "y"]
    assert got[6] == "- one\ntwo"


def test_inline_styles_hide_only_what_they_name():
    for style in ("backface-visibility: hidden", "background: url(a;display:none)", "display: none; display: block", "--display:none"):
        assert render(f'a <b style="{style}">b</b> c') == "a b c"
    for style in ("color: red; DISPLAY : None", "visibility:hidden !important; visibility: visible", "display/**/:none"):
        assert render(f'a <b style="{style}">b</b> c') == "a c"
    assert render("""<div style="visibility: hidden">no <p style="visibility: visible">yes <i>too</i></p> no</div>end""") == "yes too\n\nend"
    assert render("""<div style="display: none">no <p style="visibility: visible">no</p></div>end""") == "end"
    assert render("""<ol><li style="visibility: hidden">no<li>b</ol><table><tr><td style="visibility: hidden">no<td>x""") == "2. b\n\nx"


def test_drawings_show_their_labels_and_end_in_time():
    assert render('a<svg class="icon"/> b<p>c') == "a b\n\nc"
    assert render('a <svg><title>no</title><defs><text>no</text></defs><g>no<path d="M0"/><text x=1>one<tspan>s</tspan>'
                  '</text><text>two</text></g><text display="none">no</text></svg> b') == "a ones two b"
    assert render("<svg><path><circle><p>after") == "after"
    assert render("<svg><g/><foreignObject><div/>in <b>it</b></foreignObject></svg>") == "in it"
    assert render('<math><mi style="display: none"/><mi>x</mi></math> y') == "x y"
    assert render("<div hidden/>no</div>yes") == "yes"


def test_piece_job_checks_the_round_trip(spark, tmp_path):
    texts = [None, "", "two  words", "naïve 😀\nline", "U+2581 ▁ becomes a space"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_pieces(spark, str(tmp_path), PIECES).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for i, text in enumerate(texts):
        scores = [s.score for s in got[i].segmentations]
        assert scores == sorted(scores, reverse=True) and got[i].decodes == (i != 4)
        assert model.decode(got[i].segmentations[0].ids) == (text or "").replace("▁", " ")


def test_long_cells_keep_their_columns():
    words = " ".join(f"w{i}" for i in range(40))
    lines = render(f"<table><tr><td>a<td>{words}<td>c<tr><td>long name<td>x<td>d<tr><td>e<td>{'y' * 70}<td>f").split("\n")
    third = lines[0].index(" c") + 1
    assert [x.split("  ")[0] for x in lines if x[0] != " "] == ["a", "long name", "e"]
    assert all(x.index("w") == 11 for x in lines if "w1" in x or "w39" in x) and lines[-2].index(" d") + 1 == third
    shown = " ".join(lines).split()
    shown.remove("c")  # stands beside the first line of the long cell
    assert shown == ["a", *words.split(), "long", "name", "x", "d", "e", "y" * 70, "f"]
    spans = "<table><tr><td rowspan=3>a<td rowspan=3>b<td>c<tr><td>d<tr><td>e<tr><td>f"
    assert render(spans) == "a  b  c\n      d\n      e\nf"


def test_closed_parts_are_hidden():
    page = "<details>no<summary>sum</summary><p>no</details><details open><summary>s</summary>yes</details><dialog>no</dialog>"
    assert render(page + "<dialog open>shown</dialog><noembed>no</noembed><noframes>no</noframes>").split() == ["sum", "s", "yes", "shown"]


@pytest.mark.parametrize("start,part", [("<table><tr>", "<td colspan=1000>x"), ("<ul>", "<li>x<ul>"), ("", "<div><p>a"), ("<p><table><td>", "<div>a"),
                                        ("", "<blockquote>q"), ("<table><tr><td>" + "word " * 9000, "<td>b<tr><td>a")])
def test_time_grows_with_the_page(start, part):
    def seconds(count):
        times = []
        for _ in range(3):
            begin = time.process_time()
            render(start + part * count)
            times.append(time.process_time() - begin)
        return min(times)

    assert seconds(12000) < 3 * seconds(6000) + 0.02


def test_unused_piece_models_free_their_memory():
    with open(PIECES, "rb") as file:
        model = PieceModel(file.read())
    assert model.encode("some words, and more.", 2)
    gc.freeze()
    alive = weakref.ref(model)
    del model
    gc.unfreeze()
    assert alive() is None
