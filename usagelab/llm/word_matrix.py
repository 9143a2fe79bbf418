"""Byte-level BPE encoding and decoding on matrices of words.

The different words of a block of texts are laid out as rows of a few padded
matrices, one for each class of length.  In each round every row joins the
leftmost of its pairs with the lowest rank, so all rows become one column
shorter, and rows without a pair left are done.  Pairs are looked up in a hash
table, many at a time.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns
from usagelab.llm.bpe import PATTERN

#: The classes of length in bytes. A matrix costs the square of its width for each row, so longer words are joined alone.
WIDTHS = np.array([4, 6, 8, 10, 12, 16, 24, 32, 64, 128])
NO_PAIR = np.int32(np.iinfo(np.int32).max)
ROWS = 1 << 14
BLOCK_BYTES = 1 << 22
#: A space before something else than white space; no word reaches across the place before it.
WORD_GAP = re.compile(r" (?=\S)")
#: Where a text can't simply be split at its spaces.
LOOSE_SPACE = re.compile(r" (?:\s|$)")


class PairTable:
    """A hash table from pairs of token ids to the id of the joined token, with open addressing."""

    def __init__(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray):
        keys = self.key(left, right)
        self.shift = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.joined = np.full(len(self.keys), NO_PAIR)
        slots, rest = self.slot(keys), np.arange(len(keys))
        while len(rest):  # those that find their slot taken try the next one
            free = rest[self.keys[slots[rest]] == -1]
            self.keys[slots[free]], self.joined[slots[free]] = keys[free], joined[free]
            rest = rest[self.keys[slots[rest]] != keys[rest]]
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joined token of each pair, or NO_PAIR."""
        keys = self.key(left, right).ravel()
        slots = self.slot(keys)
        met, found = self.keys[slots], self.joined[slots]
        rest = np.flatnonzero(met != keys)
        found[rest] = NO_PAIR
        rest = rest[met[rest] != -1]
        while len(rest):
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)
            met = self.keys[slots[rest]]
            same = met == keys[rest]
            found[rest[same]] = self.joined[slots[rest[same]]]
            rest = rest[~same & (met != -1)]
        return found.reshape(left.shape)


class Ragged:
    """Lists of different length, one after the other."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        self.values, self.counts = values, counts

    def take(self, index: np.ndarray) -> Ragged:
        """The lists at ``index``."""
        counts, starts = self.counts[index], (np.cumsum(self.counts) - self.counts)[index]
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return Ragged(self.values[places], counts)

    def join(self, sizes: np.ndarray) -> Ragged:
        """The same values in fewer lists, each made of the next ``sizes`` ones."""
        ends = np.append(0, np.cumsum(self.counts))[np.append(0, np.cumsum(sizes))]
        return Ragged(self.values, np.diff(ends))


class RankedTokens:
    """The tokens of a rank file, whose ids are their ranks."""

    def __init__(self, spec: str):
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(str.split, spec.splitlines())}
        self.size = 1 + max(self.ids.values())
        pairs = [(self.ids[t[:i]], self.ids[t[i:]], rank) for t, rank in self.ids.items() for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids]
        self.left, self.right, joined = np.array(pairs, np.int32).reshape(-1, 3).T
        self.pairs = PairTable(self.left, self.right, joined)
        self.of_byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        self.spelled, self.ranks = pa.array(self.ids, pa.large_binary()), np.array([*self.ids.values(), -1], np.int32)
        by_rank = [b""] * (self.size + 1)  # the last stands for unknown ids
        for token, rank in self.ids.items():
            by_rank[rank] = token
        self.spelling = Ragged(np.frombuffer(b"".join(by_rank), np.uint8), np.array([*map(len, by_rank)]))

    def join_rows(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``rows, tokens`` of the rows that are done, until all are; ``size`` pads short rows."""
        rows, ranks = np.arange(len(tokens)), self.pairs.find(tokens[:, :-1], tokens[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), int)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = best == NO_PAIR
            if done.any():
                yield rows[done], tokens[done]
                left = ~done
                rows, tokens, ranks, at, best = rows[left], tokens[left], ranks[left], at[left], best[left]
            every, width = np.arange(len(rows)), tokens.shape[1]
            tokens[every, at] = best
            tokens = tokens[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            for first in (at - 1, at):  # the two pairs that hold the new token
                some = np.flatnonzero((first >= 0) & (first < width - 2))
                ranks[some, first[some]] = self.pairs.find(tokens[some, first[some]], tokens[some, first[some] + 1])

    @cached_property
    def joined(self) -> dict[int, int]:
        """The joined token of each pair, for one lookup at a time."""
        return dict(zip((self.left.astype(np.int64) * self.size + self.right).tolist(), self.pairs.find(self.left, self.right).tolist()))

    def join_long(self, word: np.ndarray) -> np.ndarray:
        """The ids of one word of any length, its pairs kept in a heap."""
        tokens = self.of_byte[word]
        ranks, end, none = self.pairs.find(tokens[:-1], tokens[1:]), len(word), int(NO_PAIR)
        some = np.flatnonzero(ranks != NO_PAIR)
        heap = (ranks[some].astype(np.int64) << 32 | some).tolist()  # lowest rank first, then leftmost
        heapify(heap)
        ranks, tokens = [*ranks.tolist(), none], tokens.tolist()
        before, after, joined, size = [*range(-1, end - 1)], [*range(1, end + 1)], self.joined, self.size
        while heap:
            item = heappop(heap)
            rank, i = item >> 32, item & 0xFFFFFFFF
            if ranks[i] != rank:
                continue  # one of the two has been joined with another since
            gone = after[i]
            tokens[i], tokens[gone], ranks[gone] = rank, -1, none
            after[i] = b = after[gone]
            ranks[i] = none
            if b < end:
                before[b] = i
                ranks[i] = joined.get(rank * size + tokens[b], none)
                if ranks[i] != none:
                    heappush(heap, ranks[i] << 32 | i)
            a = before[i]
            if a >= 0:
                ranks[a] = joined.get(tokens[a] * size + rank, none)
                if ranks[a] != none:
                    heappush(heap, ranks[a] << 32 | a)
        return np.array([t for t in tokens if t >= 0], np.int32)

    def encode_words(self, words: pa.Array) -> Ragged:
        """The ids of each word; a word that is a token is that token."""
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        letters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        starts, lengths = offsets[:-1], np.diff(offsets)
        whole = self.ranks[pc.index_in(words, value_set=self.spelled).fill_null(len(self.ranks) - 1).to_numpy()]
        kind = np.where((whole >= 0) | (lengths == 0), -1, np.searchsorted(WIDTHS, lengths))
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        for i in np.flatnonzero(kind == len(WIDTHS)).tolist():
            found.append((np.array([i]), self.join_long(letters[offsets[i]:offsets[i + 1]])[None]))
        for k, width in enumerate(WIDTHS.tolist()):
            alike = np.flatnonzero(kind == k)
            for start in range(0, len(alike), ROWS):
                rows = alike[start:start + ROWS]
                places = starts[rows][:, None] + np.arange(width)
                tokens = self.of_byte[letters[np.minimum(places, len(letters) - 1)]]
                tokens[np.arange(width) >= lengths[rows][:, None]] = self.size
                found += [(rows[done], joined) for done, joined in self.join_rows(tokens)]
        counts = np.zeros(len(words), np.int64)
        for rows, tokens in found:
            counts[rows] = (tokens != self.size).sum(axis=1)
        ids = np.empty(counts.sum(), np.int32)
        starts = np.cumsum(counts) - counts
        for rows, tokens in found:
            ids[(starts[rows][:, None] + np.arange(tokens.shape[1]))[tokens != self.size]] = tokens[tokens != self.size]
        return Ragged(ids, counts)


@lru_cache(maxsize=2)
def ranked_tokens(spec: str) -> RankedTokens:
    """The tokens of a rank file, made once in each Python worker."""
    return RankedTokens(spec)


def split_words(pieces: pa.Array, lead: str) -> tuple[pa.Array, np.ndarray]:
    """The words of all pieces in a row, and how many each piece has; ``lead`` stands before each piece."""
    texts = [lead + p for p in pieces.to_pylist()]
    if not lead:
        split = [PATTERN.findall(t) for t in texts]
        return pa.array(chain.from_iterable(split), pa.string()), np.array([*map(len, split)], np.int64)
    words = PATTERN.findall("".join(texts))  # no word reaches over the space before a piece
    ends = np.searchsorted(np.cumsum([*map(len, words)]), np.cumsum([*map(len, texts)])) + 1
    return pa.array(words, pa.string()), np.diff(ends, prepend=0)


def encode_pieces(tokens: RankedTokens, pieces: pa.Array, lead: str) -> Ragged:
    """The ids of different pieces of text, each with ``lead`` before it."""
    plain = pc.utf8_is_alpha(pieces)  # letters alone are one word
    others, counts = split_words(pieces.filter(pc.invert(plain)), lead)
    simple = pc.binary_join_element_wise(pa.scalar(lead), pieces.filter(plain), "")
    plain = plain.to_numpy(zero_copy_only=False)
    words = others.dictionary_encode()
    found = tokens.encode_words(pa.concat_arrays([simple, words.dictionary]))
    # words of plain pieces come first, then the different ones of the others
    index, each = np.empty(len(simple) + len(others), np.int64), np.ones(len(pieces), np.int64)
    each[~plain] = counts
    of_plain = np.repeat(plain, each)
    index[of_plain], index[~of_plain] = np.arange(len(simple)), len(simple) + words.indices.to_numpy()
    return found.take(index).join(each)


def encode_block(tokens: RankedTokens, texts: pa.Array) -> Ragged:
    """The ids of each text; texts are split at spaces and each different piece is encoded once."""
    if any(map(LOOSE_SPACE.search, values := texts.to_pylist())):
        split = pa.array([WORD_GAP.split(t) for t in values], pa.list_(pa.string()))
    else:
        split = pc.split_pattern(texts, " ")
    counts, pieces = split.value_lengths().to_numpy().astype(np.int64), split.flatten()
    first = np.zeros(len(pieces), bool)
    first[np.cumsum(counts) - counts] = True
    heads, later = pieces.filter(pa.array(first)).dictionary_encode(), pieces.filter(pa.array(~first)).dictionary_encode()
    index = np.empty(len(pieces), np.int64)
    index[first], index[~first] = heads.indices.to_numpy(), len(heads.dictionary) + later.indices.to_numpy()
    one, two = encode_pieces(tokens, heads.dictionary, ""), encode_pieces(tokens, later.dictionary, " ")
    return Ragged(np.append(one.values, two.values), np.append(one.counts, two.counts)).take(index).join(counts)


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in blocks of about BLOCK_BYTES; null is an empty text."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + BLOCK_BYTES)))
        yield texts.slice(start, stop - start)
        start = stop


def encode_by_rank(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text; all rows stay.

    ``ranks`` is the text of a rank file: a token in base 64 and its rank on
    each line.  No text stands for a special token.  A null or empty text gets
    an empty list.  A column named ``ids`` is replaced; other columns stay.
    """
    def prepare():
        tokens = ranked_tokens(ranks)

        def compute(texts: pa.Array) -> list[pa.Array]:
            blocks = [encode_block(tokens, block) for block in text_blocks(texts)]
            counts = np.concatenate([np.zeros(1, np.int64), *(b.counts for b in blocks)])
            ids = np.concatenate([np.zeros(0, np.int32), *(b.values for b in blocks)])
            return [pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(ids))]
        return compute

    return add_columns(docs, [text], [T.StructField("ids", T.ArrayType(T.IntegerType()))], prepare)


def decode_by_rank(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; all rows stay.

    They may cut a character in two, so they are not text.  Null and unknown
    ids give nothing, and neither does a null list.  A column named
    ``decoded`` is replaced; other columns stay.
    """
    def prepare():
        tokens = ranked_tokens(ranks)

        def compute(lists: pa.Array) -> list[pa.Array]:
            out = []
            for start in range(0, len(lists), 64):
                some = lists.slice(start, 64)
                ids = some.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                ids = np.where((ids >= 0) & (ids < tokens.size), ids, tokens.size)
                found = tokens.spelling.take(ids).join(some.value_lengths().fill_null(0).to_numpy())
                data = found.values.tobytes()
                out += [data[a:b] for a, b in pairwise([0, *np.cumsum(found.counts).tolist()])]
            return [pa.array(out, pa.binary())]
        return compute

    return add_columns(encoded, [ids], [T.StructField("decoded", T.BinaryType())], prepare)
