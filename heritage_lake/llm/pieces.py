"""Sampled SentencePiece segmentations that can be repeated, and lossless decoding.

The pieces that could cover a text form a lattice. Going forward, every place gets the
summed weight of all ways to reach it; going backward from the end, pieces are drawn with
their share of that weight. The draws depend on the row's key alone, so a row is segmented
alike wherever and whenever it is processed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heritage_lake.llm.words import mixed

# No piece spans a line break or begins a word in the middle, so these units can be segmented one by one.
_UNITS = re.compile(r" *[^ \n]+| +|\n")
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Draws are whole numbers of so many bits; shares are rounded to the same grid.
_DRAW_BITS = 26
_DRAWS = 1 << _DRAW_BITS


class PieceLattice:
    """Segmentation lattices over the vocabulary of a SentencePiece model file.

    A piece of vocabulary rank r weighs (r + 10) ** -``sharpness``: a small value gives
    varied segmentations, a large one nearly always the longest common pieces. Lattices
    of units are remembered, and forgotten after ``limit`` characters.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0, limit: int = 3_000_000):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes: dict[int, bytes] = {}
        self.byte_ids = np.zeros(256, np.int64)
        rank, prefixes = 0, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain = piece.replace("▁", " ")
                self.bytes[i] = plain.encode()
                key = np.zeros(1, np.uint64)
                for char in plain:
                    key = mixed(key + np.uint64(ord(char)) + _STEP)
                    prefixes.setdefault(int(key[0]), (-1, 0.0))
                prefixes[int(key[0])] = (i, -sharpness * np.log(rank + 10.0))
                rank += 1
        # The beginnings of all pieces by hash, each with its piece, if it is one, and that piece's log weight.
        self.prefixes = np.array(sorted(prefixes), np.uint64)
        self.prefix_piece = np.array([prefixes[k][0] for k in sorted(prefixes)], np.int64)
        self.prefix_weight = np.array([prefixes[k][1] for k in sorted(prefixes)])
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.places = 0  # place 0 is the start of every unit; each character of a lattice adds the place after it
        self.first_way = np.zeros(1, np.int32)  # for each place, its first way in the three arrays below
        self.until, self.pieces, self.origins = (np.zeros(0, np.int32) for _ in range(3))

    def _arcs(self, codes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces found in ``codes``: first character, last character, piece and log weight."""
        at, key, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        spelt, size = np.ones(len(codes), bool), 0
        while len(at):
            key = mixed(key + codes[at + size] + _STEP)
            slot = np.minimum(np.searchsorted(self.prefixes, key), len(self.prefixes) - 1)
            hit = self.prefixes[slot] == key
            at, key, slot = at[hit], key[hit], slot[hit]
            whole = self.prefix_piece[slot] >= 0
            found.append((at[whole], at[whole] + size, self.prefix_piece[slot[whole]], self.prefix_weight[slot[whole]]))
            if not size:
                spelt[at[whole]] = False
            size += 1
            inside = at + size <= last[at]
            at, key = at[inside], key[inside]
        # Characters outside the vocabulary are spelled in bytes: one piece for ASCII, else noted as ~code point.
        at = np.flatnonzero(spelt)
        code = codes[at].astype(np.int64)
        found.append((at, at, np.where(code < 128, self.byte_ids[np.minimum(code, 127)], ~code), np.full(len(at), -14.0)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def learn(self, units: list[str]) -> None:
        """Lay out the lattices of new units, all at once: forward sums, then the draws going backward."""
        codes = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        stops = np.cumsum(sizes)
        offset = np.arange(len(codes)) - np.repeat(stops - sizes, sizes)
        first, last, piece, weight = self._arcs(codes, np.repeat(stops - 1, sizes))
        order = np.argsort((offset[last] * len(codes) + last) * 64 + np.minimum(last - first, 63))
        first, last, piece, weight = first[order], last[order], piece[order], weight[order]
        begins = offset[first] == 0
        # Log of the summed weight of all ways to each place; column by column over all units.
        reach = np.zeros(len(codes))
        bounds = np.searchsorted(offset[last], np.arange(offset.max() + 2))
        for column, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            ends = last[a:b]
            groups = np.flatnonzero(np.r_[True, ends[1:] != ends[:-1]])
            near = reach[ends - 1] if column else 0.0
            ways = np.exp(np.where(begins[a:b], 0.0, reach[first[a:b] - 1]) + weight[a:b] - near)
            base = near[groups] if column else 0.0
            reach[ends[groups]] = base + np.log(np.add.reduceat(ways, groups))
        share = np.exp(np.where(begins, 0.0, reach[first - 1]) + weight - reach[last])
        # The likeliest way comes first, so that most draws end there.
        order = np.argsort(last + np.round(1.0 - np.minimum(share, 1.0), 9) / 2)
        first, last, piece, begins, share = (x[order] for x in (first, last, piece, begins, share))
        final = np.r_[last[1:] != last[:-1], True]
        start = np.flatnonzero(np.r_[True, final[:-1]])
        number = np.arange(len(last)) - np.repeat(start, np.diff(np.r_[start, len(last)]))
        step = 1
        while step <= number.max():  # running sums within each place
            share[step:] += np.where(number[step:] >= step, share[:-step], 0.0)
            step *= 2
        bound = np.where(final, _DRAWS, np.minimum(np.rint(share * _DRAWS), _DRAWS))
        self.first_way = np.concatenate([self.first_way, (len(self.until) + start).astype(np.int32)])
        self.until = np.concatenate([self.until, bound.astype(np.int32)])
        self.pieces = np.concatenate([self.pieces, piece.astype(np.int32)])
        self.origins = np.concatenate([self.origins, np.where(begins, 0, self.places + first).astype(np.int32)])
        self.ends.update(zip(units, (self.places + stops).tolist()))
        self.places += len(codes)

    def sample(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """One sampled segmentation for each text, drawn with its key."""
        if self.places > self.limit:
            self.forget()
        lists = [_UNITS.findall(f" {text}") if text else [] for text in texts]
        new = list(set().union(*lists) - self.ends.keys())
        if new:
            self.learn(new)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        place = np.fromiter(map(self.ends.__getitem__, chain.from_iterable(lists)), np.int32, sizes.sum())
        if not len(place):
            return [np.zeros(0, np.int64) for _ in texts]
        number = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = mixed(np.repeat(keys.view(np.uint64), sizes) + mixed(number.astype(np.uint64)))
        units, drawn, taken = np.arange(len(place)), [], np.zeros(len(place), np.int64)
        while len(units):
            seed = mixed(seed + _STEP)
            draw = (seed >> np.uint64(64 - _DRAW_BITS)).astype(np.int32)
            way = self.first_way[place]
            passed = np.flatnonzero(self.until[way] <= draw)
            while len(passed):
                way[passed] += 1
                passed = passed[self.until[way[passed]] <= draw[passed]]
            drawn.append((units, self.pieces[way]))
            taken[units] += 1
            place = self.origins[way]
            on = place > 0
            units, seed, place = units[on], seed[on], place[on]
        last = np.cumsum(taken) - 1
        out = np.empty(last[-1] + 1, np.int64)
        for back, (units, ids) in enumerate(drawn):
            out[last[units] - back] = ids
        stops = np.r_[0, last + 1][np.cumsum(sizes)]
        return [self.spelled(x) for x in np.split(out, stops[:-1])]

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The ids with characters outside the vocabulary replaced by the pieces of their bytes."""
        places = np.flatnonzero(ids < 0)
        if not len(places):
            return ids
        spelt = [self.byte_ids[list(chr(~i).encode())] for i in ids[places].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[places] = list(map(len, spelt))
        out = np.repeat(ids, sizes)
        out[out < 0] = np.concatenate(spelt)
        return out

    def decode(self, ids: list[int]) -> str:
        """The exact text that was segmented."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode()[1:]


@lru_cache(maxsize=2)
def worker_lattice(model_file: str, sharpness: float = 1.0) -> PieceLattice:
    """The lattices of this Python worker, which serve all the tasks that it runs."""
    return PieceLattice(model_file, sharpness)


def encode_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, copy: Column | None = None) -> DataFrame:
    """``doc_id, pieces, lossless``: a sampled segmentation of every whole text, as piece ids.

    ``seed`` gives another sample, for instance in another epoch. ``lossless`` says that
    the pieces decode to the text. An empty text has no pieces, a null text null ones.
    Rows with one ``doc_id`` are segmented alike, unless ``copy`` numbers them from 0.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    if copy is not None:
        key = F.when(copy > 0, F.xxhash64(F.lit(seed), "doc_id", copy)).otherwise(key)
    source = docs.select("doc_id", "text", key.alias("key"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = worker_lattice(model_file, sharpness)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                texts = part.column(1).to_pylist()
                sampled = lattice.sample([t or "" for t in texts], part.column(2).to_numpy())
                pieces = [None if t is None else ids.astype(np.int32) for t, ids in zip(texts, sampled)]
                same = [t is None or lattice.decode(ids.tolist()) == t for t, ids in zip(texts, sampled)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(pieces, pa.list_(pa.int32())), pa.array(same)],
                                                 names=["doc_id", "pieces", "lossless"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(encode, f"doc_id {id_type}, pieces array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text``: the texts behind the ``pieces`` of :func:`encode_pieces`."""
    source = encoded.select("doc_id", "pieces")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = worker_lattice(model_file)
        for batch in batches:
            texts = [None if ids is None else lattice.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(decode, f"doc_id {id_type}, text string")
