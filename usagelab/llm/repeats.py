"""Remove passages that occurred before, found with a family of suffix arrays.

A passage of ``length`` bytes that occurs twice has the same smallest hash
among its substrings of ANCHOR bytes, at the same place.  So it is enough to
index the suffixes that start at those places, its anchors.  Neighbouring
passages with one anchor form a stretch.  Stretches whose anchor occurs only
once, as the hashes tell, are left alone.

Of all others, each task sorts the suffixes of a batch of documents by their text, followed by
the text before the anchor.  The suffix arrays are cut up by anchor and meet in
the tasks that hold the index: a new array is scanned against the levels already
there, and levels of like size are merged, so that each suffix is moved only a
logarithmic number of times.  A stretch found again is a later copy as a whole.
Different stretches with the same anchor may still share some passages, which
are compared in the end.  Where an anchor is so frequent that its stretches would
fill a task, as with a footer on every page, each of their passages is sent by
itself instead: they spread over all tasks, and equal ones are joined before they
are sent.  Hashes only choose what to compare; texts are compared by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.order import with_order_key
from usagelab.session import reliable_checkpoint

ANCHOR = 50
BLOCK = 1 << 18
PLACE_BITS = np.uint64(19)
#: Anchors and suffixes that a task sorts at once, and bytes of text for each task that holds a part of the index.
ANCHORS_HELD, SUFFIXES_HELD, INDEX_BYTES = 1 << 20, 1 << 18, 1 << 24
#: Anchors that occur more often than this are frequent; of all frequent ones, so many are sent to every task.
FREQUENT, FREQUENT_HELD = 1 << 17, 1 << 20
#: ``stretch`` holds its start in the document, its number of passages, and its bytes before the anchor;
#: ``more`` counts further places of the anchor that are not sent along.
ANCHORED = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("stretch", "<i8"), ("more", "<i4")])
PLACE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])
FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes; for anchors the one by which they were chosen."""
    hashes = np.zeros(len(text), np.uint64)
    for column in text.T[::-1]:
        hashes = hashes * np.uint64(FACTOR) + column
    return mix(hashes) >> PLACE_BITS


class Suffixes(NamedTuple):
    """Suffixes with their stretches: first the text from the anchor on, then the text before it.

    Bytes are stored one higher, which UTF-8 leaves room for, so that zero can fill up the rest.
    """

    text: np.ndarray
    place: np.ndarray

    def as_bytes(self) -> np.ndarray:
        return self.text.view(np.uint8).reshape(len(self.text), self.text.dtype.itemsize)

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(self.text[rows], self.place[rows])

    @staticmethod
    def join(parts: list[Suffixes]) -> Suffixes:
        return Suffixes(*map(np.concatenate, zip(*parts)))


class Sampler:
    """Chooses the anchors of all passages in a batch of texts."""

    def __init__(self, length: int):
        self.length, self.anchor = length, min(ANCHOR, length)
        size = BLOCK + length + 1
        self.up, self.down = (np.multiply.accumulate(np.append(np.uint64(1), np.full(size, f, np.uint64))) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))

    def of_batch(self, docs: np.ndarray, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, data = text_bytes(texts)
        for begin in range(int(offsets[0]), int(offsets[-1]) - self.length + 1, BLOCK):
            yield self.of_block(docs, offsets, begin, data[begin:min(begin + BLOCK + self.length - 1, int(offsets[-1]))])

    def of_block(self, docs: np.ndarray, offsets: np.ndarray, begin: int, data: np.ndarray) -> np.ndarray:
        length, size = self.length, len(data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:size], out=sums[1:])
        hashes = mix((sums[self.anchor:] - sums[:-self.anchor]) * self.down[:size - self.anchor + 1])
        # the smallest hash of each passage; of equal ones the first
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        reach, wanted = 1, length - self.anchor + 1
        while reach < wanted:
            step = min(reach, wanted - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        first, last = np.searchsorted(offsets, (begin, begin + len(least)), side="right") - 1
        inside = np.ones(len(least), bool)  # passages that don't run on into the next document
        new = np.append(True, least[1:] != least[:-1])
        for end in offsets[first + 1:last + 2] - begin:
            inside[max(0, end - length + 1):max(0, end)] = False
            if end < len(new):
                new[end] = True
        cuts = np.append(np.flatnonzero(new | ~inside), len(least))
        start, stop = cuts[:-1], cuts[1:]
        start, stop = start[inside[start]], stop[inside[start]]
        row = np.searchsorted(offsets, start + begin, side="right") - 1
        at = (least[start] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        found = np.zeros(len(start), ANCHORED)
        found["anchor"], found["doc"] = least[start] >> PLACE_BITS, docs[row]
        found["stretch"] = (start + begin - offsets[row]) << 32 | (stop - start) << 16 | (at - start)
        return found


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return offsets, np.frombuffer(texts.buffers()[2] or b"", np.uint8)


def suffixes_of_batch(docs: np.ndarray, texts: pa.Array, stretches: pa.Array, length: int) -> Iterator[Suffixes]:
    """The suffixes at the anchors of the given stretches of each text."""
    before = length - min(ANCHOR, length)
    offsets, data = text_bytes(texts)
    padded = np.concatenate([np.zeros(before, np.uint8), data[offsets[0]:offsets[-1]] + np.uint8(1), np.zeros(length, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, length + before)
    steps = np.arange(length + before) - before
    rows, values = np.repeat(np.arange(len(docs)), stretches.value_lengths().fill_null(0)), stretches.flatten().to_numpy()
    for some in range(0, len(values), SUFFIXES_HELD):
        row, value = rows[some:some + SUFFIXES_HELD], values[some:some + SUFFIXES_HELD]
        place = np.empty(len(row), PLACE)
        place["doc"], place["start"], place["count"] = docs[row], value >> 32, value >> 16 & 0xFFFF
        left = value & 0xFFFF
        text = windows[offsets[row] - offsets[0] + place["start"] + left]
        text *= (steps >= -left[:, None]) & (steps < (place["count"] + length - 1 - left)[:, None])
        yield Suffixes(np.concatenate([text[:, before:], text[:, :before]], axis=1).view(f"S{length + before}").ravel(), place)


def first_of_each(suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Rows in the order of their text: the first place of each text, and all later ones."""
    order = np.lexsort((suffixes.place["start"], suffixes.place["doc"], suffixes.text))
    text = suffixes.text[order]
    first = np.append(True, text[1:] != text[:-1])[:len(text)]
    return order[first], order[~first]


def single_passages(suffixes: Suffixes, length: int) -> Iterator[Suffixes]:
    """All passages of the stretches.  Equal ones come together, since they start equally far before their anchors."""
    text, place = suffixes.as_bytes(), suffixes.place
    left, end = np.count_nonzero(text[:, length:], axis=1), text.shape[1]
    for before in range(end - length + 1):
        rows = np.flatnonzero((left >= before) & (left - before < place["count"]))
        if len(rows):
            starts = place[rows]
            starts["start"] += (left[rows] - before).astype(np.int32)
            starts["count"] = 1
            yield Suffixes(np.concatenate([text[rows, end - before:], text[rows, :length - before]], axis=1).view(f"S{length}").ravel(), starts)


class Levels:
    """Suffix arrays of growing size; each text is in one of them, with its first place."""

    def __init__(self, length: int):
        self.length, self.anchor, self.levels = length, min(ANCHOR, length), []

    def add(self, batch: Suffixes) -> Iterator[np.ndarray]:
        """Take in a suffix array; gives the places that turn out to have an earlier copy."""
        for level in self.levels:
            at = np.minimum(np.searchsorted(level.text, batch.text), len(level.text) - 1)
            same = level.text[at] == batch.text
            if same.any():
                at, new = at[same], batch.place[same]
                old = level.place[at]
                sooner = (new["doc"] < old["doc"]) | ((new["doc"] == old["doc"]) & (new["start"] < old["start"]))
                yield np.where(sooner, old, new)
                level.place[at[sooner]] = new[sooner]
                batch = batch.take(~same)
        if len(batch.text):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2].text) < 2 * len(self.levels[-1].text):
            self.merge()

    def merge(self) -> None:
        both = Suffixes.join([self.levels.pop(), self.levels.pop()])
        self.levels.append(both.take(np.argsort(both.text, kind="stable")))

    def shared_passages(self) -> Iterator[np.ndarray]:
        """Places of passages that an earlier stretch with other text around them has too."""
        while len(self.levels) > 1:
            self.merge()
        if not self.levels:
            return
        suffixes = self.levels.pop()
        anchors = suffixes.as_bytes()[:, :self.anchor]
        near = (anchors[1:] == anchors[:-1]).all(axis=1)
        for passages in single_passages(suffixes.take(np.append(near, False) | np.append(False, near)), self.length):
            yield passages.place[first_of_each(passages)[1]]


def pack(array: np.ndarray) -> bytes:
    """Compressed with the bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(array.view(np.uint8).reshape(-1, array.dtype.itemsize).T).tobytes(), 1)


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    plain = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.array(plain.reshape(kind.itemsize, -1).T, order="C").view(kind).ravel()  # a copy: levels are written to


def join_spans(entries: np.ndarray) -> np.ndarray:
    """Entries of one document whose passages follow one another become one entry."""
    entries = entries[np.lexsort((entries["start"], entries["doc"]))]
    if not len(entries):
        return entries
    new = np.flatnonzero(np.append(True, (entries["doc"][1:] != entries["doc"][:-1]) | (entries["start"][1:] != (entries["start"] + entries["count"])[:-1])))
    joined = entries[new]
    joined["count"] = np.add.reduceat(entries["count"], new)
    return joined


def in_portions(arrays: Iterator, size: int, length=len) -> Iterator[list]:
    """Lists of arrays with about ``size`` rows together."""
    held, count = [], 0
    for array in arrays:
        if length(array):
            held.append(array)
            count += length(array)
        if count > size:
            yield held
            held, count = [], 0
    if held:
        yield held


def dealt(parts: int, numbers: np.ndarray, columns: list, copies: np.ndarray) -> pa.RecordBatch:
    """A row for each part of the index, made by the functions ``columns`` from its rows, and one for ``copies``, which any part can pass on."""
    order = np.argsort(numbers, kind="stable")
    found, cuts = np.unique(numbers[order], return_index=True)
    rows = np.split(order, cuts[1:])[:len(found)]
    aside = [int(copies["doc"][0]) % parts] if len(copies) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(aside + found.tolist(), pa.int64()), pa.array([pack(copies) for _ in aside] + [None] * len(rows), pa.binary())]
        + [pa.array([None for _ in aside] + [c(r) for r in rows], pa.binary()) for c in columns], names=["part", "copies", "places", "texts"][:2 + len(columns)])


def shared_anchors(docs: DataFrame, key: str, length: int, parts: int, frequent: int) -> tuple[DataFrame, np.ndarray]:
    """``doc, stretches``: the stretches of each document whose anchor occurs elsewhere too; and the hashes of frequent anchors."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(length)
        arrays = (found for batch in batches if batch.num_rows for found in sampler.of_batch(batch.column(0).to_numpy(), batch.column(1)))
        for held in in_portions(arrays, ANCHORS_HELD):
            found = np.concatenate(held)
            found = found[np.argsort(found["anchor"], kind="stable")]
            # two of each tell that there are several
            third = np.append([False, False], found["anchor"][2:] == found["anchor"][:-2])[:len(found)]
            first = np.flatnonzero(np.append(True, found["anchor"][1:] != found["anchor"][:-1]))
            found["more"][first] = np.add.reduceat(third, first, dtype=np.int32)
            sent = found[~third]
            yield dealt(parts, sent["anchor"] % np.uint64(parts), [lambda rows: pack(sent[rows])], found[third])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(*columns: np.ndarray | None) -> pa.RecordBatch:
            size = next(len(c) for c in columns if c is not None)
            return pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()) if c is None else pa.array(c.astype(np.int64)) for c in columns],
                                              names=["doc", "stretch", "anchor", "places"])

        held = []
        for batch in batches:
            for copies, places in zip(*batch.columns[1:]):
                if copies.is_valid:
                    found = unpack(copies.as_py(), ANCHORED)
                    yield out(found["doc"], found["stretch"], None, None)
                else:
                    held.append(unpack(places.as_py(), ANCHORED))
        if held:
            found = np.concatenate(held)
            found = found[np.argsort(found["anchor"], kind="stable")]
            same = found["anchor"][1:] == found["anchor"][:-1]
            several = found[np.append(same, False) | np.append(False, same)]
            yield out(several["doc"], several["stretch"], None, None)
            first = np.flatnonzero(np.append(True, ~same))
            places = np.add.reduceat(found["more"].astype(np.int64) + 1, first)
            often = places > frequent
            yield out(None, None, found["anchor"][first[often]], places[often])

    sampled = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(sample, "part long, copies binary, places binary")
    found = reliable_checkpoint(sampled.repartition(parts, "part").mapInArrow(count, "doc long, stretch long, anchor long, places long"))
    often = found.where("anchor is not null").orderBy(F.desc("places")).limit(FREQUENT_HELD).select("anchor").toArrow()
    stretches = found.where("anchor is null").groupBy("doc").agg(F.collect_list("stretch").alias("__stretches"))
    return stretches, np.sort(often.column(0).to_numpy().astype(np.uint64))


def later_copies(docs: DataFrame, key: str, length: int, frequent: int) -> DataFrame:
    """``doc, start, count``: runs of passages that have an earlier copy."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // INDEX_BYTES)
    anchor = min(ANCHOR, length)
    shared, often = shared_anchors(docs, key, length, parts, frequent)

    def send(numbers: np.ndarray, sent: Suffixes, copies: np.ndarray) -> pa.RecordBatch:
        return dealt(parts, numbers, [lambda rows: pack(sent.place[rows]), lambda rows: zstandard.compress(sent.text[rows].tobytes(), 1)], join_spans(copies))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (found for batch in batches if batch.num_rows
                  for found in suffixes_of_batch(batch.column(key).to_numpy(), batch.column("text").fill_null(""), batch.column("__stretches"), length))
        for held in in_portions(arrays, SUFFIXES_HELD, lambda s: len(s.text)):
            suffixes = Suffixes.join(held)
            first, later = first_of_each(suffixes)
            sent = suffixes.take(first)
            anchors = text_hashes(sent.as_bytes()[:, :anchor])
            apart = np.isin(anchors, often)
            yield send(anchors[~apart] % np.uint64(parts), sent.take(~apart), suffixes.place[later])
            for passages in single_passages(sent.take(apart), length):
                first, later = first_of_each(passages)
                single = passages.take(first)
                # numbers from ``parts`` on tell single passages from stretches
                yield send(text_hashes(single.as_bytes()) % np.uint64(parts) + np.uint64(parts), single, passages.place[later])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches, single = Levels(length), Levels(length)

        def out(places: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(places[n])) for n in PLACE.names], names=PLACE.names)

        for batch in batches:
            for part, copies, places, texts in zip(*batch.columns):
                if copies.is_valid:
                    yield out(unpack(copies.as_py(), PLACE))
                    continue
                levels, width = (stretches, 2 * length - anchor) if part.as_py() < parts else (single, length)
                array = Suffixes(np.frombuffer(zstandard.decompress(texts.as_py()), f"S{width}"), unpack(places.as_py(), PLACE))
                yield from map(out, levels.add(array))
        shared = list(stretches.shared_passages())
        if shared:
            yield out(join_spans(np.concatenate(shared)))

    # the same rows and columns as in the last join, so that both use one shuffle of the texts
    joined = docs.join(shared.withColumnRenamed("doc", key), key, "left")
    sorted_batches = joined.mapInArrow(sort, "part long, copies binary, places binary, texts binary")
    return sorted_batches.repartition(parts, "part").mapInArrow(meet, "doc long, start int, count int")


def remove_repeats(docs: DataFrame, length: int = 100, as_text: bool = False, frequent: int = FREQUENT) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same
    one; copies are judged on the texts as given.  All rows and columns stay;
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``
    are added.  With ``as_text``, ``kept`` is a string, and a character of
    which a part was removed goes as a whole.  A null text counts as empty.  Rows that share an id, or have
    none, are ordered by text, so a repeated row loses its text to the first.
    ``frequent`` only decides how work is spread: around places that occur more
    often, passages are sent one by one.
    """
    key = "__key"
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed = with_order_key(docs, key).drop(*added)
    spans = later_copies(keyed, key, length, frequent).select("doc", F.struct("start", (F.col("start") + F.col("count") + (length - 1)).alias("stop")).alias("span"))
    grouped = spans.groupBy(F.col("doc").alias(key)).agg(F.collect_list("span").alias("__spans"))
    joined = keyed.join(grouped, key, "left").drop(key)
    kept = [c for c in joined.columns if c != "__spans"]
    schema = T.StructType([joined.schema[c] for c in kept] + [T.StructField("kept", T.StringType() if as_text else T.BinaryType())] + [T.StructField(c, T.LongType()) for c in added[1:]])

    def cut(text: bytes, spans: pa.Array | None) -> tuple[bytes, int, int, int]:
        if spans is None:
            return text, len(text), 0, 0
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, spans.field(0).to_numpy(), 1)
        np.add.at(edge, spans.field(1).to_numpy(), -1)
        stay = np.cumsum(edge[:-1]) == 0
        runs = int((~stay[1:] & stay[:-1]).sum()) + int(not stay[0])
        return np.frombuffer(text, np.uint8)[stay].tobytes(), len(text), len(text) - int(stay.sum()), runs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [cut((t.as_py() or "").encode(), s.values if s.is_valid else None) for t, s in zip(batch.column("text"), batch.column("__spans"))]
            left = pa.array([r[0].decode("utf-8", "ignore") for r in rows], pa.string()) if as_text else pa.array([r[0] for r in rows], pa.binary())
            new = [left] + [pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + new, names=schema.names)

    return joined.mapInArrow(run, schema)
