"""The best segmentations of whole texts into the pieces of a SentencePiece model, and back to text.

A segmentation's score is the sum of its pieces' scores. Within a stretch of text that no piece
crosses, a forward pass finds the best score up to every place; a search from the end then takes
these as exact estimates of what remains (A*), so it meets complete segmentations in order of score.
The stretches of a text are independent, which gives the best ones of the whole text.
"""

from __future__ import annotations

import gc
import re
import weakref
from collections.abc import Callable, Iterable
from functools import cached_property
from heapq import heappop, heappush, nlargest, nsmallest

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"


class _Remembered(dict):
    """The results of a function by argument, each computed when it is first asked for.

    ``forget`` drops those that were not asked for since the last time it was called."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function, self.earlier = function, {}

    def __missing__(self, key):
        value = self.earlier.get(key)
        if value is None:
            value = self.function(key)
        self[key] = value
        return value

    def forget(self) -> None:
        self.earlier = dict(self)
        self.clear()


class PieceModel:
    """``model``: the bytes of a model file whose normaliser leaves text as it is."""

    def __init__(self, model: bytes, most_stretches: int = 400_000):
        self.model, self.most_stretches = model, most_stretches

    def __getstate__(self):
        return {"model": self.model, "most_stretches": self.most_stretches}

    @cached_property
    def _known(self) -> tuple[ahocorasick.Automaton, set[str], list[bytes], float]:
        """A matcher that finds all pieces in a text, each with its (length, score, id); the characters that are
        pieces; the id of each byte; the score of a character that no piece has: 10 below the worst of any
        piece, as in unigram models."""
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces, data = {}, [np.array([model.unk_id()], "<i4").tobytes()] * 256
        for i in range(model.vocab_size()):
            name, number = model.id_to_piece(i), np.array([i], "<i4").tobytes()
            if model.is_byte(i):
                data[int(name[3:5], 16)] = number
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[name] = len(name), model.get_score(i), number
        matcher = ahocorasick.Automaton()
        for name, piece in pieces.items():
            matcher.add_word(name, piece)
        matcher.make_automaton()
        usual = [s for _, s, _ in pieces.values() if s > -1e8]
        return matcher, {p for p in pieces if len(p) == 1}, data, min(usual, default=0.0) - 10

    def _matches(self, part: str) -> Iterable[tuple[int, tuple[int, float, bytes]]]:
        """All pieces in ``part`` as (last place, (length, score, id)), by last place and the longest first; a
        character that is no piece counts as one of its bytes' ids."""
        matcher, known, data, unknown = self._known
        found = matcher.iter(part)
        if known.issuperset(part):
            return found
        single = [(i, (1, unknown, b"".join([data[b] for b in c.encode("utf-8", "surrogatepass")])))
                  for i, c in enumerate(part) if c not in known]
        return sorted([*found, *single], key=lambda match: match[0])

    @cached_property
    def _names(self) -> list[str]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return [model.id_to_piece(i) for i in range(model.vocab_size())
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]

    @cached_property
    def _stretch(self) -> re.Pattern:
        """Where to cut: before the space ahead of a word, and around line ends, if no piece spans those."""
        pieces = self._names
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            return re.compile(r"(?s).+")
        if any("\n" in p and len(p) > 1 for p in pieces):
            return re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    @cached_property
    def _pairs(self) -> set[str]:
        """Neighbouring characters that some piece has; no piece crosses a place between others."""
        return {p[i:i + 2] for p in self._names for i in range(len(p) - 1)}

    @cached_property
    def _met(self) -> _Remembered:
        owner = weakref.proxy(self)  # no cycle, so that a model that is no longer used frees its memory at once
        return _Remembered(lambda stretch: owner._best(stretch))

    def segment(self, stretch: str, n: int) -> tuple[list[tuple[float, bytes]], float]:
        """The ``n`` best segmentations (all, if there are fewer) as (score, ids), best first, and the
        score of the next one, which the search knows before it has walked it."""
        size = len(stretch)
        best, ending = [0.0] + [-np.inf] * size, [[] for _ in range(size + 1)]
        for last, (length, score, ids) in self._matches(stretch):
            start = last + 1 - length
            ending[last + 1].append((start, score, ids))
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
        found, order = [], 0
        agenda = [(-best[-1], 0, size, 0.0, None)]
        while agenda and len(found) < n:
            _, _, end, behind, path = heappop(agenda)
            if not end:
                ids = []
                while path:
                    ids.append(path[0])
                    path = path[1]
                found.append((behind, b"".join(ids)))
                continue
            for start, score, ids in ending[end]:
                order -= 1  # of equal scores the latest goes first, which leads to a complete one soonest
                heappush(agenda, (-(behind + score + best[start]), order, start, behind + score, (ids, path)))
        return found, -agenda[0][0] if agenda else -np.inf

    def _walk(self, part: str) -> tuple[float, bytes, float]:
        """Score and ids of the best segmentation, and what the second loses against it.

        A search that stops at the first segmentation follows the best way into every place, so that way and
        the score of the next best one are all that the forward pass has to keep."""
        size = len(part)
        best, next_best, came = [0.0] + [-np.inf] * size, [-np.inf] * (size + 1), [None] * (size + 1)
        for end, (length, score, ids) in self._matches(part):
            start = end + 1 - length
            end += 1
            score += best[start]
            if score >= best[end]:  # of equal scores the shortest last piece
                next_best[end], best[end], came[end] = best[end], score, (start, ids)
            elif score > next_best[end]:
                next_best[end] = score
        pieces, gap, at = [], np.inf, size
        while at:
            if best[at] - next_best[at] < gap:
                gap = best[at] - next_best[at]
            at, ids = came[at]
            pieces.append(ids)
        return best[size], b"".join(pieces[::-1]), gap

    def _parts(self, stretch: str) -> list[str]:
        """The stretch cut where no piece has the characters on both sides."""
        pairs = self._pairs
        cuts = [i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in pairs]
        return [stretch[a:b] for a, b in zip([0, *cuts], [*cuts, len(stretch)], strict=True)] if cuts else [stretch]

    def _best(self, stretch: str) -> tuple[float, bytes, float]:
        """Score and ids of the best segmentation, and what the second loses against it."""
        parts = self._parts(stretch)
        if len(parts) == 1:
            return self._walk(stretch)
        scores, ids, gaps = zip(*[self._met[part] for part in parts], strict=True)
        return sum(scores), b"".join(ids), min(gaps)

    def _changes(self, stretch: str, n: int) -> list[tuple[float, bytes]]:
        """(loss, ids) of the second to the ``n``-th best segmentation."""
        found = [(0.0, b"")]
        for part in self._parts(stretch):
            found = nlargest(n, [(a + b, x + y) for a, x in found for b, y in self.segment(part, n)[0]], key=lambda f: f[0])
        return [(found[0][0] - score, ids) for score, ids in found[1:]]

    def encode(self, text: str | None, n: int = 1) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of the whole text: (score, ids as little-endian 32-bit integers).

        Null and empty texts have one, without pieces. Segmentations of equal score come in an order that
        depends on the text alone."""
        if not text:
            return [(0.0, b"")]
        if len(self._met) > self.most_stretches:
            self._met.forget()
        stretches = self._stretch.findall(SPACE + text.replace(" ", SPACE))
        scores, ids, gaps = zip(*map(self._met.__getitem__, stretches), strict=True)
        total = sum(scores)
        out = [(total, b"".join(ids))]
        if n > 1:
            # Only the n - 1 stretches that lose least by a change can be changed in the n best.
            places = [gaps.index(min(gaps))] if n == 2 else sorted(nsmallest(n - 1, range(len(gaps)), key=gaps.__getitem__))
            choices = [(0.0, ())]
            for at in places:
                choices = nsmallest(n, choices + [(lost + gap, (*changes, (at, other))) for lost, changes in choices
                                                  for gap, other in self._changes(stretches[at], n)], key=lambda c: c[0])
            for lost, changes in choices[1:]:
                changed = list(ids)
                for at, other in changes:
                    changed[at] = other
                out.append((total - lost, b"".join(changed)))
        return out

    @cached_property
    def _texts(self) -> pa.Array:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return pa.array([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                         else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(model.vocab_size())], pa.binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of piece ids; they equal the encoded ones, but for U+2581, which becomes a space."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self._texts.take(ids.values), mask=ids.is_null() if ids.null_count else None)
        joined = pc.binary_replace_slice(pc.binary_join(pieces, b""), 0, 1, b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that form no characters
            return pa.array([None if x is None else x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())


def _shared(spark: SparkSession, path: str, most_stretches: int = 400_000):
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(PieceModel(file.read(), most_stretches))  # the size of the model file


def _lists(parts: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(p) // 4 for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))


SEGMENTATIONS = "array<struct<score: double, ids: array<int>>>"


def _encoded(model: PieceModel, texts: pa.Array, n: int) -> tuple[pa.ListArray, list[bytes]]:
    """The segmentations of a batch of texts, and the ids of each text's best one."""
    found = [model.encode(t.as_py(), n) for t in texts]
    gc.freeze()  # spares the collector from scanning the kept segmentations, which hold no cycles
    flat = [x for several in found for x in several]
    each = pa.StructArray.from_arrays([pa.array([s for s, _ in flat], pa.float64()), _lists([x for _, x in flat])], ["score", "ids"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(f) for f in found]), pa.int32()), each), [f[0][1] for f in found]


def best_segmentations(spark: SparkSession, text: str, model: str, n: int = 1) -> Column:
    """The ``n`` best segmentations of column ``text`` under the model file ``model``, best first."""
    shared = _shared(spark, model)

    @F.arrow_udf(SEGMENTATIONS)
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(shared.value, texts, n)[0]

    return encode(F.col(text))


def checked_segmentations(spark: SparkSession, text: str, model: str, n: int = 1) -> Column:
    """A struct of ``best_segmentations`` and ``decodes``: whether the best one gives the text back (null: an empty one)."""
    shared = _shared(spark, model)

    @F.arrow_udf(f"segmentations {SEGMENTATIONS}, decodes boolean")
    def encode(texts: pa.Array) -> pa.Array:
        segmentations, best = _encoded(shared.value, texts, n)
        same = pc.equal(shared.value.decode(_lists(best)), texts.fill_null(""))
        return pa.StructArray.from_arrays([segmentations, same], ["segmentations", "decodes"])

    return encode(F.col(text))


def decoded_text(spark: SparkSession, ids: Column, model: str) -> Column:
    """The text of an array of piece ids; null for null."""
    shared = _shared(spark, model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return shared.value.decode(lists)

    return decode(ids)
