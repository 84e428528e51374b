"""Encode texts with a SentencePiece BPE model and seeded merge dropout, and decode them.

Merges wait in an agenda ordered by the model's scores. A merge that comes up is
skipped when a hash keyed by the seed, the document, the word's place in it and the
merge falls below the dropout rate. So every occurrence of a word is segmented on
its own, a text gets another segmentation for every seed, always the same one for
one seed, and always one that decodes to the text.

Words repeat, so segmentations are remembered by the word and the merges skipped so
far, with the merges that lead there. An occurrence starts without skipped merges and
draws for each merge on the way; the first one that it skips leads to the next
remembered segmentation, until it skips none. Only segmentations not met before are
merged, many together, each by its own agenda, as columns of one matrix.

Defined results for odd input: a null or empty text has no ids and decodes to an
empty text; characters outside the vocabulary become bytes; repeated rows get
equal ids; an empty table gives an empty result.
"""

from __future__ import annotations

import bisect
import heapq
import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.catalog import load_table
from shoplens.llm.words import mix, slices

DROPOUT = 0.1
#: Words remembered in each of two generations.
_CACHED_WORDS = 100_000
#: Segmentations with skipped merges remembered in each of two generations.
_CACHED_VARIANTS = 300_000
#: Parts of at most this many characters are merged together, about so many at a time.
_MATRIX_CHARS = 64
_MATRIX_WORDS = 8192
_NONE = np.iinfo(np.int64).max
_SPACE = "▁"
# No piece holds a space after another character, so parts can be encoded alone.
_parts = re.compile(r" *[^ ]+| +").findall


class SubwordModel:
    """The pieces of a SentencePiece BPE model with encoding by agenda and decoding."""

    def __init__(self, model_file: str, dropout: float = DROPOUT, seed: int = 0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._limit = int(dropout * 2**32)
        self._seed = seed
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._bytes = [0] * 256
        self._decoded: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[value] = i
                self._decoded.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self._decoded.append(b"")
            else:
                self._ids[piece] = i
                self._scores[piece] = -model.get_score(i)
                self._decoded.append(piece.replace(_SPACE, " ").encode())
        # The ids of each known part and the merges that lead there: those in use and an older generation.
        self._plain: list[dict[str, tuple[bytes, bytes]]] = [{}, {}]
        # The same by (part, skipped merges...).
        self._variants: list[dict[tuple, tuple[bytes, bytes]]] = [{}, {}]
        # The first piece of each character; -1 where it takes several bytes or marks the end of a word.
        self._letters = np.full(0x110000, -1, dtype=np.int32)
        self._letters[1:128] = self._bytes[1:128]
        merges = {}
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = self._ids.get(piece[:cut]), self._ids.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = i
        self._letters[ord(" ")], self._letters[ord(_SPACE)] = self._letters[ord(_SPACE)], -1
        self._pairs = np.array([*sorted(merges), _NONE])
        self._merged = np.array([merges.get(pair, -1) for pair in self._pairs.tolist()])
        scores = np.zeros(len(self._decoded))
        scores[list(self._ids.values())] = list(self._scores.values())
        self._rank = np.unique(scores, return_inverse=True)[1].astype(np.int64)
        self._chars = np.zeros(len(scores), dtype=np.int64)
        self._chars[list(self._ids.values())] = list(map(len, self._ids))

    def _keys(self, documents: np.ndarray, places: np.ndarray) -> np.ndarray:
        """A 32-bit key for each word occurrence, from the seed, its document's id and its place there."""
        seeded = mix(documents.astype(np.int64).view(np.uint64) ^ mix(np.array([self._seed]).astype(np.uint64)))
        return mix(seeded + places.astype(np.uint64)) >> np.uint64(32)

    def _skipped(self, keys: np.ndarray, merges: np.ndarray) -> np.ndarray:
        """Whether occurrences skip merges, each given as its start << 8 | its length."""
        drawn = (keys ^ merges.astype(np.uint64) * np.uint64(0x9E3779B1)) * np.uint64(0x85EBCA6B)
        return (drawn >> np.uint64(8) & np.uint64(0xFFFFFFFF)) < np.uint64(self._limit)

    def segment(
        self, word: str, key: int | None = None, done: list[int] | None = None, skips: Sequence[int] = ()
    ) -> list[str]:
        """Pieces of one part of a text; parts are merged in the order of the model's scores.

        Merges are skipped by the ``key`` of an occurrence, or if they are among ``skips``.
        The others are added to ``done``.
        """
        pieces = list(word)
        if _SPACE in pieces:
            # A literal mark for spaces is no space: it is spelled in bytes.
            pieces = ["\0" + c if c == _SPACE else c for c in pieces]
        for i in range(len(word) - len(word.lstrip(" "))):
            pieces[i] = _SPACE
        score_of, push, pop = self._scores.get, heapq.heappush, heapq.heappop
        agenda = []
        for i, merged in enumerate(map(str.__add__, pieces, pieces[1:])):
            score = score_of(merged)
            if score is not None:
                agenda.append((score, i, merged))
        heapq.heapify(agenda)
        before, after = list(range(-1, len(pieces) - 1)), [*range(1, len(pieces)), -1]
        limit = self._limit if key is not None else 0
        while agenda:
            _, left, merged = pop(agenda)
            right = after[left]
            own = pieces[left]
            if right < 0 or not own or len(own) + len(pieces[right]) != len(merged) or own + pieces[right] != merged:
                continue
            if limit and (key ^ (left << 8 | len(merged)) * 0x9E3779B1) * 0x85EBCA6B >> 8 & 0xFFFFFFFF < limit:
                continue
            if skips and left << 8 | len(merged) in skips:
                continue
            if done is not None:
                done.append(left << 8 | len(merged))
            pieces[left], pieces[right] = merged, ""
            after[left] = right = after[right]
            if right >= 0:
                before[right] = left
                both = merged + pieces[right]
                score = score_of(both)
                if score is not None:
                    push(agenda, (score, left, both))
            left = before[left]
            if left >= 0:
                both = pieces[left] + merged
                score = score_of(both)
                if score is not None:
                    push(agenda, (score, left, both))
        return [p for p in pieces if p]

    def _encode_part(self, word: str, key: int | None = None, skips: Sequence[int] = ()) -> tuple[bytes, bytes]:
        """(ids, merges that lead to them) of one part."""
        done: list[int] = []
        pieces = self.segment(word, key, done, skips)
        ids = list(map(self._ids.get, pieces))
        if None in ids:
            ids = []
            for piece in pieces:
                known = self._ids.get(piece)
                spelled = piece.lstrip("\0").encode("utf-8", "surrogatepass") or b"\0"
                ids.extend([known] if known is not None else [self._bytes[b] for b in spelled])
        return struct.pack(f"<{len(ids)}i", *ids), struct.pack(f"<{len(done)}q", *done)

    def _waiting(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, skips: np.ndarray) -> tuple:
        """(place in the agenda, merged piece) of neighbouring pieces, the left one starting ``at``."""
        pairs = left << 32 | right
        found = np.searchsorted(self._pairs, pairs)
        merged = self._merged[found]
        waits = self._pairs[found] == pairs
        if len(skips):
            merge = at << 8 | self._chars[merged]
            for skipped in skips:
                waits &= merge != skipped
        return np.where(waits, self._rank[merged] << 8 | at, _NONE), merged

    def _encode_together(self, words: list[str], skips: list[tuple[int, ...]]) -> list[tuple[bytes, bytes]]:
        """``_encode_part`` of many short words: row by row their letters, column by column their agendas."""
        left_out = np.full((max(map(len, skips)), len(words)), -1, dtype=np.int64)
        for i, own in enumerate(skips):
            left_out[: len(own), i] = own
        width = max(map(len, words))
        letters = "".join([word.ljust(width, "\0") for word in words]).encode("utf-32-le", "surrogatepass")
        # The last row stands for the ends of the word, which merge with nothing.
        pieces = np.full((width + 1, len(words)), -1, dtype=np.int64)
        pieces[:width] = self._letters[np.frombuffer(letters, dtype=np.uint32).reshape(-1, width).T]
        odd = np.flatnonzero(np.count_nonzero(pieces >= 0, axis=0) < list(map(len, words)))
        rows = np.arange(width + 1)[:, None]
        after = np.repeat(np.minimum(rows + 1, width), len(words), axis=1)
        before = np.repeat(np.where(rows > 0, rows - 1, width), len(words), axis=1)
        agenda, merges = self._waiting(pieces, np.roll(pieces, -1, axis=0), rows, left_out)
        done_by, done = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        while True:
            first = agenda.min(axis=0)
            word = np.flatnonzero(first != _NONE)
            if not len(word):
                break
            left = first[word] & 255
            right, merged = after[left, word], merges[left, word]
            done_by.append(word)
            done.append(left << 8 | self._chars[merged])
            pieces[left, word], pieces[right, word], agenda[right, word] = merged, -1, _NONE
            after[left, word] = follower = after[right, word]
            before[follower, word] = left
            leader = before[left, word]
            out = left_out[:, word]
            agenda[left, word], merges[left, word] = self._waiting(merged, pieces[follower, word], left, out)
            agenda[leader, word], merges[leader, word] = self._waiting(pieces[leader, word], merged, leader, out)
        kept = pieces.T >= 0
        ends = (4 * np.cumsum(np.count_nonzero(kept, axis=1))).tolist()
        ids = pieces.T[kept].astype("<i4").tobytes()
        by = np.concatenate(done_by)
        path = np.concatenate(done)[np.argsort(by, kind="stable")].astype("<i8").tobytes()
        stops = (8 * np.cumsum(np.bincount(by, minlength=len(words)))).tolist()
        encoded = [(ids[a:b], path[c:d]) for a, b, c, d in zip([0, *ends], ends, [0, *stops], stops)]
        for i in odd.tolist():
            encoded[i] = self._encode_part(words[i], skips=skips[i])
        return encoded

    def _encode_parts(self, words: list[str], skips: list[tuple[int, ...]]) -> Iterator[tuple[bytes, bytes]]:
        """``_encode_part`` of many parts, which are ordered by length."""
        short = bisect.bisect(words, _MATRIX_CHARS, key=len)
        for i in range(0, short, _MATRIX_WORDS):
            own = slice(i, min(i + _MATRIX_WORDS, short))
            yield from self._encode_together(words[own], skips[own])
        for i in range(short, len(words)):
            yield self._encode_part(words[i], skips=skips[i])

    def _learn(self, plain: bool, parts: set) -> dict:
        """The known segmentations, with ``parts`` among them: words, or tuples of a word and its skipped merges.

        A full dictionary becomes the older generation; what is used again moves back,
        so frequent parts stay known in bounded memory.
        """
        cache, limit = (self._plain, _CACHED_WORDS) if plain else (self._variants, _CACHED_VARIANTS)
        if len(cache[0]) >= limit:
            cache[:] = [{}, cache[0]]
        known, older = cache
        missing = parts - known.keys()
        again = missing & older.keys()
        known.update(zip(again, map(older.__getitem__, again)))
        if plain:
            words = new = sorted(missing - again, key=len)
            skips: list[tuple[int, ...]] = [()] * len(new)
        else:
            new = sorted(missing - again, key=lambda part: len(part[0]))
            words, skips = [part[0] for part in new], [part[1:] for part in new]
        known.update(zip(new, self._encode_parts(words, skips)))
        return known

    def _first_skipped(self, keys: np.ndarray, found: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, list[int]]:
        """(places of the occurrences that skip a merge on their way, the first merge that each skips)."""
        merges = np.frombuffer(b"".join([path for _, path in found]), dtype="<i8")
        of = np.repeat(np.arange(len(found)), [len(path) // 8 for _, path in found])
        skipped = self._skipped(keys[of], merges)
        changed, first = np.unique(of[skipped], return_index=True)
        return changed, merges[skipped][first].tolist()

    def encode_all(self, texts: Sequence[str], documents: Sequence[int] | None = None) -> list[np.ndarray]:
        """Ids of whole texts, each read as if one space stood before it; ``documents`` are their ids (or all 0)."""
        documents = np.zeros(len(texts), dtype=np.int64) if documents is None else np.asarray(documents)
        encoded = []
        for begin, end in slices(texts):
            # Between single spaces the parts are the plain words.
            parts = [
                [] if not text
                else _parts(" " + text) if text[0] == " " or "  " in text
                else [" " + word for word in text.split(" ")]
                for text in texts[begin:end]
            ]
            known = self._learn(True, set().union(*parts))
            words = list(chain.from_iterable(parts))
            found = list(map(known.__getitem__, words))
            ids = [own for own, _ in found]
            counts = np.array(list(map(len, parts)), dtype=np.int64)
            ends = np.cumsum(counts)
            if self._limit:
                places = np.arange(len(words)) - np.repeat(ends - counts, counts)
                keys = self._keys(np.repeat(documents[begin:end], counts), places)
                changed, skips = self._first_skipped(keys, found)
                variants = [(words[i], skip) for i, skip in zip(changed.tolist(), skips, strict=True)]
                while variants:
                    known = self._learn(False, set(variants))
                    found = list(map(known.__getitem__, variants))
                    for i, (own, _) in zip(changed.tolist(), found, strict=True):
                        ids[i] = own
                    more, skips = self._first_skipped(keys[changed], found)
                    variants = [(*variants[i], skip) for i, skip in zip(more.tolist(), skips, strict=True)]
                    changed = changed[more]
            stops = ends.tolist()
            encoded += [np.frombuffer(b"".join(ids[a:b]), dtype="<i4") for a, b in zip([0, *stops], stops)]
        return encoded

    def encode(self, text: str, document: int = 0) -> np.ndarray:
        """Ids of one whole text."""
        return self.encode_all([text], [document])[0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self._decoded.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


@lru_cache(maxsize=1)
def _loaded(model_file: str, dropout: float, seed: int) -> SubwordModel:
    """The model of this worker process, with the words it remembers from earlier tasks."""
    return SubwordModel(model_file, dropout, seed)


def encode_documents(documents: DataFrame, model_file: str, dropout: float = DROPOUT, seed: int = 0) -> DataFrame:
    """Per document: doc_id, ``ids``, their number and whether they decode to the text."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _loaded(model_file, dropout, seed)
        for batch in batches:
            for begin, end in slices(batch["text"].tolist()):
                rows = batch.iloc[begin:end]
                encoded = model.encode_all(rows["text"].fillna("").tolist(), rows["key"].to_numpy())
                ids = pd.Series(encoded, index=rows.index, dtype=object)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"],
                    "ids": ids,
                    "n_ids": ids.map(len),
                    "decodes": [model.decode(i.tolist()) == (t or "") for i, t in zip(ids, rows["text"], strict=True)],
                })

    return documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInPandas(
        encode, "doc_id bigint, ids array<int>, n_ids bigint, decodes boolean"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (with an ``ids`` column) with the decoded ``text``."""

    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _loaded(model_file, DROPOUT, 0)
        for column in columns:
            yield pd.Series([model.decode([] if ids is None else ids) for ids in column], dtype=object)

    decode.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return encoded.withColumn("text", F.pandas_udf(decode, "string")("ids"))


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document with merge dropout, by the model in the folder TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(load_table(spark, data_dir, "documents"), model_file)
