"""Find licence notices in files by a positional index of their rare words.

The index keeps where the words of licence notices stand in which notice. Of each file only the
rarest licence words are looked up: each posting gives the place where a notice's key phrase would
begin, and the postings of two rare words must agree on it. Places that are left are checked for the
whole phrase, and scored by how much of the notice stands around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.storage import small_batches


@dataclass(frozen=True)
class Notice:
    """``phrase`` must stand word for word within ``text``; a file has the notice wherever it has the phrase."""

    label: str
    phrase: str
    text: str


# Usual short notices of common licences, each with the phrase that no such notice lacks.
NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction"),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("agpl-3", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    Notice("mpl-2", "mozilla public license v 2", "subject to the terms of the mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met"),
)

# Letters, digits and everything beyond ASCII belong to words; A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """All words of a UTF-8 text in order, with only A-Z lower-cased; none for null."""
    return (text or b"").translate(_WORD_BYTES).split()


class RareWordIndex:
    """Postings (notice, place in its phrase) of the two words of each key phrase that the fewest files have."""

    def __init__(self, notices: tuple[Notice, ...], files_with: dict[bytes, int]):
        self.texts = [words_of(n.text.encode()) for n in notices]
        self.phrases = [words_of(n.phrase.encode()) for n in notices]
        self.offsets, self.postings = [], {}
        for i, (text, phrase) in enumerate(zip(self.texts, self.phrases, strict=True)):
            places = [k for k in range(len(text)) if text[k:k + len(phrase)] == phrase]
            if not phrase or not places:
                raise ValueError(f"the phrase {notices[i].phrase!r} does not stand in its notice")
            self.offsets.append(places[0])
            for place in sorted(range(len(phrase)), key=lambda k, p=phrase: (files_with.get(p[k], 0), k))[:2]:
                self.postings.setdefault(phrase[place], []).append((i, place))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(notice, first word of its phrase, share of the notice that stands there) for every place."""
        rare = self.postings.keys() & set(words)
        if not rare:
            return
        at = {word: [] for word in rare}
        for place, word in enumerate(words):
            if word in rare:
                at[word].append(place)
        starts: dict[int, list[np.ndarray]] = {}
        for word in rare:
            for notice, place in self.postings[word]:
                starts.setdefault(notice, []).append(np.array(at[word]) - place)
        for notice, found in starts.items():
            phrase, text = self.phrases[notice], self.texts[notice]
            if len(found) < min(2, len(phrase)):
                continue  # the file lacks a rare word of this phrase
            for start in (np.intersect1d(*found) if len(found) == 2 else found[0]).tolist():
                if start >= 0 and words[start:start + len(phrase)] == phrase:
                    first = start - self.offsets[notice]
                    there = sum(0 <= k < len(words) and words[k] == word for k, word in enumerate(text, first))
                    yield notice, start, there / len(text)


def _files_with_words(rows: DataFrame, notices: tuple[Notice, ...]) -> dict[bytes, int]:
    """In how many files each word of a key phrase stands. Each task sends one row per such word."""
    vocabulary = frozenset(w for n in notices for w in words_of(n.phrase.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = Counter()
        for batch in batches:
            for text in batch.column(0):
                files.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(files.keys(), pa.binary()), pa.array(files.values(), pa.int64())], ["word", "files"])

    found = rows.mapInArrow(count, "word binary, files long").groupBy("word").agg(F.sum("files"))
    return {bytes(word): files for word, files in found.collect()}  # at most the words of the notices


def find_notices(rows: DataFrame, text: str, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``rows`` with ``licence_words`` (the number of words) and ``licence_notices``: an array of
    (``label``, ``phrase``, ``start``, ``share``) with every place of every notice, by place.

    ``start`` counts words from 0; ``share`` is the part of the whole notice that stands in place around the
    phrase. Null and empty texts have no words and no notices. Columns of these two names are replaced."""
    small_batches(rows.sparkSession, 500)
    raw = F.col(text).cast("binary")
    index = RareWordIndex(notices, _files_with_words(rows.select(raw), notices))

    @F.arrow_udf("words long, notices array<struct<label string, phrase string, start long, share double>>")
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            words = words_of(value.as_py())
            found = sorted(index.find(words), key=lambda f: (f[1], f[0]))
            out.append({"words": len(words), "notices": [
                {"label": notices[i].label, "phrase": notices[i].phrase, "start": start, "share": share} for i, start, share in found]})
        place = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("start", pa.int64()), ("share", pa.float64())])
        return pa.array(out, pa.struct([("words", pa.int64()), ("notices", pa.list_(place))]))

    hidden = "_found"
    while hidden in rows.columns:
        hidden += "_"
    return (rows.withColumn(hidden, scan(raw))
            .withColumns({"licence_words": F.col(hidden)["words"], "licence_notices": F.col(hidden)["notices"]}).drop(hidden))
