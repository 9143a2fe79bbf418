"""Byte-level BPE encoding and decoding with a compiled lexicon.

Most words of a corpus are a few thousand frequent ones.  Those are counted
over all texts, encoded once and compiled into a minimal acyclic automaton:
words share their prefixes and their suffixes, and the number of words passed
on the way through it is a word's place in the table of ids.  The file is sent
to every executor and memory-mapped, so all its workers share one copy.  Words
outside the lexicon are merged by rank as they come, so both ways give the
same ids.
"""

from __future__ import annotations

import atexit
import json
import os
import re
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelab.llm.batches import add_columns

#: The public split pattern of this family of tokenizers.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before white space or the end: the only places where a text can't be split at its spaces.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: PATTERN for many texts at once, with a zero character after each, which counts as its end.
PATTERN_OF_MANY = r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+"
#: The first 592 characters but for zero, most of them Latin letters.
LATIN = re.compile("[\1-\u024f]*")
CHUNKS_KEPT = 250_000
#: In bytes. Looking words up takes memory by the longest word, so longer ones are merged as they come.
LONGEST_WORD = 64


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` with its classes of letters, numbers and white space spelled out, for texts of LATIN or its lower case.

    The standard library takes half the time of one that knows all classes.
    """
    known = "".join(map(chr, range(0x250)))
    known = "".join(sorted({*known, *known.lower()}))
    members = {name: "".join(map(re.escape, regex.findall(name, known))) for name in (r"\p{L}", r"\p{N}", r"\s")}

    def spell(part: re.Match) -> str:
        found = part[0] if part[0][0] == "[" else f"[{part[0]}]"
        for name, characters in members.items():
            found = found.replace(name, characters)
        return found

    return re.compile(re.sub(r"\[[^]]*\]|\\p\{[LN]\}|\\s", spell, pattern))


MANY, MANY_LATIN = regex.compile(PATTERN_OF_MANY), latin_pattern(PATTERN_OF_MANY)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: token ids, merges by rank, and texts kept as one token."""

    spec: str

    def __reduce__(self):
        return Vocabulary, (self.spec,)  # without what has been worked out from it

    @cached_property
    def data(self) -> dict:
        return json.loads(self.spec)

    @cached_property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.data["added_tokens"]}

    @cached_property
    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; an unused id stands for none."""
        symbols, ids = byte_symbols(), self.data["model"]["vocab"]
        table = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            table[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        for text, i in self.special.items():
            table[i] = text.encode()
        return table

    @cached_property
    def word_end(self) -> str:
        """What marks tokens that end a word, if the vocabulary tells them apart."""
        return self.data["model"].get("end_of_word_suffix") or ""

    @cached_property
    def merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """Merges words by rank, and the id of each rank: the 256 bytes come first, then the merges in order.

        A word end is written as a zero byte, which joins the byte before it
        ahead of all other merges.  Whole texts must hold words that end so, or line ends;
        without word ends, a zero byte stands between two words.
        """
        symbols, ids, end = byte_symbols(), self.data["model"]["vocab"], self.word_end
        pairs = (m if isinstance(m, list) else m.split(" ") for m in self.data["model"]["merges"])
        tokens = dict.fromkeys([*(s + end for s in symbols), *symbols, *("".join(p) for p in pairs)])

        def spell(token: str) -> bytes:
            last = bool(end) and token.endswith(end)
            return bytes(symbols[c] for c in (token[:-len(end)] if last else token)) + b"\0" * last

        ranks = {spell(token): rank for rank, token in enumerate(tokens)}
        return tiktoken.Encoding("words", pat_str="\n|[^\0]+\0" if end else "\0|[^\0]+", mergeable_ranks=ranks, special_tokens={}), np.array([ids[t] for t in tokens], np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, packed: neighbours of lowest rank are joined until none can be joined."""
        coding, ids = self.merger
        if self.word_end or any(0 in w for w in words):
            ranks = [coding._encode_single_piece(w) for w in words]
            packed = ids[np.fromiter(chain.from_iterable(ranks), np.int64)].tobytes()
            ends = [0, *accumulate(4 * len(r) for r in ranks)]
            return [packed[a:b] for a, b in pairwise(ends)]
        found = ids[coding.encode_to_numpy(b"\0".join([*words, b""]).decode(), disallowed_special=())]
        return cut_at(found, self.token_bytes.index(b"\0"))


def cut_at(ids: np.ndarray, end: int) -> list[bytes]:
    """What stands before each ``end`` in ``ids``, packed."""
    packed, ends = ids.tobytes(), 4 * np.flatnonzero(ids == end)
    return [packed[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]


def forget_others(known: dict[str, bytes], wanted: set[str]) -> None:
    """Keep only what is ``wanted`` again."""
    kept = {w: known[w] for w in wanted & known.keys()}
    known.clear()
    known.update(kept)


class Lexicon:
    """A minimal acyclic automaton over byte strings with ids as output."""

    def __init__(self, parts: np.ndarray):
        self.root, edges, words, self.longest = (int(x) for x in parts[:4])
        cuts = np.cumsum([4, edges, edges, edges, words + 1])
        self.keys, self.targets, self.passed, self.starts = (parts[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = parts[cuts[-1]:].astype(np.int32).tobytes()

    @staticmethod
    def compile(words: dict[bytes, bytes]) -> np.ndarray:
        """Build the automaton from sorted words; equal tails become one state.

        A state is known by whether a word ends there and by its edges.  Words
        that hold a zero byte are left out, since zero ends a word in ``find``.
        """
        ordered = sorted(w for w in words if w and 0 not in w)
        states: dict[tuple, int] = {}
        number: list[int] = []  # words that can still follow from each state
        path: list[list] = [[False, []]]  # of the word before: is it an end, edges that are settled

        def settle(depth: int, word: bytes) -> None:
            while len(path) > depth + 1:
                end, edges = path.pop()
                key = (end, tuple(edges))
                if key not in states:
                    states[key] = len(number)
                    number.append(end + sum(number[t] for _, t in edges))
                path[-1][1].append((word[len(path) - 1], states[key]))

        last = b""
        for word in ordered:
            common = len(os.path.commonprefix([last, word]))
            settle(common, last)
            path.extend([False, []] for _ in word[common:])
            path[-1][0] = True
            last = word
        settle(0, last)
        root = len(number)
        states[(None, tuple(path[0][1]))] = root
        edges = []
        for (end, out), state in states.items():
            skipped = int(bool(end))
            for byte, target in out:
                edges.append((state << 8 | byte, target << 1 | 0, skipped))
                skipped += number[target]
        ends = {state for (end, _), state in states.items() if end}
        edges = sorted((k, t | int(t >> 1 in ends), s) for k, t, s in edges)
        table = np.array(edges, np.int64).reshape(-1, 3)
        starts = np.cumsum([0] + [len(words[w]) for w in ordered])
        ids = np.frombuffer(b"".join(words[w] for w in ordered), np.int32)
        return np.concatenate([[root, len(edges), len(ordered), max(map(len, ordered), default=0)],
                               table[:, 0], table[:, 1], table[:, 2], starts, ids]).astype(np.int64)

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word in the lexicon, or -1; all words advance one byte at a time."""
        found = np.full(len(words), -1, np.int64)
        live = np.array([i for i, w in enumerate(words) if 0 < len(w) <= self.longest and 0 not in w], np.int64)
        if not len(live) or not len(self.keys):
            return found
        letters = np.array([words[i] for i in live], f"S{self.longest}").view(np.uint8).reshape(len(live), -1)
        letters = np.pad(letters, ((0, 0), (0, 1)))
        state, place, end = np.full(len(live), self.root), np.zeros(len(live), np.int64), np.zeros(len(live), bool)
        for depth in range(self.longest + 1):
            letter = letters[:, depth]
            done = letter == 0
            found[live[done & end]] = place[done & end]
            key = state << 8 | letter
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = ~done & (self.keys[at] == key)
            at, live, letters = at[on], live[on], letters[on]
            if not len(live):
                break
            state, end, place = self.targets[at] >> 1, (self.targets[at] & 1).astype(bool), place[on] + self.passed[at]
        return found

    def outputs(self, places: np.ndarray) -> list[bytes]:
        """The packed ids of the words at these places."""
        return [self.ids[a:b] for a, b in zip(self.starts[places].tolist(), self.starts[places + 1].tolist())]


def split_special(text: str, special: dict[str, int]) -> list[str]:
    """Cut out the texts that are one token; they stand at odd places."""
    if not any(s in text for s in special):
        return [text]
    return regex.split("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")", text)


def chunks_of(text: str) -> list[str]:
    """Parts of a text that can be tokenized alone; joined by one space each they give the text.

    A text with a space before other white space stays whole.
    """
    return [text] if LOOSE_SPACE.search(text) else text.split(" ")


def words_of(chunks: Collection[str], lead: str) -> tuple[list[str], list[str], dict[str, list[str]]]:
    """Chunks in some order and all their words, each taken with ``lead`` before it, with a zero character after each chunk's words.

    Chunks that hold a zero character themselves are returned apart, with the words of each.
    """
    latin = list(filter(LATIN.fullmatch, chunks))
    others = list(set(chunks).difference(latin)) if len(latin) < len(chunks) else []
    alone = {c: PATTERN.findall(lead + c) for c in others if "\0" in c}
    others = [c for c in others if c not in alone]
    split = [pattern.findall(lead + f"\0{lead}".join(some) + "\0") if some else [] for pattern, some in ((MANY_LATIN, latin), (MANY, others))]
    return latin + others, split[0] + split[1], alone


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", min_share: float = 2e-6, max_words: int = 60_000) -> list[str]:
    """The words that make up at least ``min_share`` of all words of the corpus, most frequent first.

    Such a word has that share in at least one partition too, so a partition
    passes on only the words that reach it there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, later = Counter(), Counter()
        total = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in split_special(value.as_py() or "", vocabulary.special)[::2]:
                    head, *rest = chunks_of(part)
                    first[head] += 1
                    later.update(rest)
            if len(first) + len(later) > CHUNKS_KEPT:
                _add_words(total, first, later)
        _add_words(total, first, later)
        least = max(2, min_share * total.total())
        kept = [(w, n) for w, n in total.items() if n >= least]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r["word"] for r in counted.orderBy(F.desc("n"), "word").limit(max_words).collect()]


def _add_words(total: Counter, first: Counter, later: Counter) -> None:
    for counter, lead in ((first, ""), (later, " ")):
        chunks, words, alone = words_of(counter.keys(), lead)
        counts = map(counter.__getitem__, chunks)
        n = next(counts, 0)
        for word in words:
            if word == "\0":
                n = next(counts, 0)
            else:
                total[word] += n
        for chunk, own in alone.items():
            for word in own:
                total[word] += counter[chunk]
        counter.clear()


def publish_lexicon(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> str:
    """Compile the frequent words of ``docs`` and send the file to all executors; returns its name."""
    words = [w for w in map(str.encode, frequent_words(docs, vocabulary, text)) if len(w) <= LONGEST_WORD]
    folder = os.path.realpath(tempfile.mkdtemp(prefix="lexicon-"))
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(os.path.join(folder, name), Lexicon.compile(dict(zip(words, vocabulary.merge(words)))))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


class Encoder:
    """Encodes texts in one task; remembers the ids of the chunks it met last."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.first: dict[str, bytes] = {}  # of chunks that begin a text
        self.later: dict[str, bytes] = {}  # of chunks that follow a space, which is theirs

    def learn(self, chunks: set[str], lead: str, known: dict[str, bytes]) -> None:
        """Find the ids of new chunks: frequent words from the lexicon, others by merging."""
        if len(known) + len(chunks) > CHUNKS_KEPT:
            forget_others(known, chunks)
        new, split, alone = words_of(chunks - known.keys(), lead)
        words = list(set(split) - {"\0"} | set().union(*alone.values()))
        ids = {}
        for start in range(0, len(words), 1 << 15):
            some = words[start:start + (1 << 15)]
            coded = [w.encode() for w in some]
            places = self.lexicon.find(coded)
            ids.update(zip([some[i] for i in np.flatnonzero(places >= 0)], self.lexicon.outputs(places[places >= 0])))
            rare = np.flatnonzero(places < 0).tolist()
            ids.update(zip([some[i] for i in rare], self.vocabulary.merge([coded[i] for i in rare])))
        known.update((c, b"".join([ids[w] for w in s])) for c, s in alone.items())
        ids["\0"] = np.int32(-1).tobytes()  # no token's id
        known.update(zip(new, cut_at(np.frombuffer(b"".join(map(ids.__getitem__, split)), np.int32), -1)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers."""
        plans, heads, others = [], set(), set()
        for text in texts:
            plan: list[bytes | list[str]] = []  # ids of a special text, or chunks
            for i, part in enumerate(split_special(text, self.vocabulary.special)):
                if i % 2:
                    plan.append(np.int32(self.vocabulary.special[part]).tobytes())
                elif part:
                    plan.append(chunks_of(part))
                    heads.add(plan[-1][0])
                    others.update(plan[-1][1:])
            plans.append(plan)
        self.learn(heads, "", self.first)
        self.learn(others, " ", self.later)
        first, later = self.first, self.later.__getitem__
        return [b"".join([p if isinstance(p, bytes) else first[p[0]] + b"".join(map(later, p[1:])) for p in plan]) for plan in plans]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, lexicon: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text; all rows and columns stay.

    A null text counts as empty and gets an empty list.
    """
    def prepare():
        encoder = Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))

        def compute(texts: pa.Array) -> list[pa.Array]:
            packed = encoder.encode([t or "" for t in texts.to_pylist()])
            offsets = np.cumsum([0] + [len(p) // 4 for p in packed])
            return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))]
        return compute

    return add_columns(docs, [text], [T.StructField("ids", T.ArrayType(T.IntegerType()))], prepare)


def decode_ids(tokens: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; all rows and columns stay.

    Ids that cut a character in two give the replacement character; unknown
    and null ids give nothing; a null list gives an empty text.
    """
    def prepare():
        table = vocabulary.token_bytes
        last = len(table)
        find = table.__getitem__

        def compute(lists: pa.Array) -> list[pa.Array]:
            out = []
            for row in lists:
                values = row.values
                found = [] if values is None else values.to_numpy(zero_copy_only=False).tolist() if not values.null_count else [v for v in values.to_pylist() if v is not None]
                if found and (max(found) >= last or min(found) < 0):
                    found = [v for v in found if 0 <= v < last]
                out.append(b"".join(map(find, found)).decode("utf-8", "replace"))
            return [pa.array(out, pa.string())]
        return compute

    return add_columns(tokens, [ids], [T.StructField("decoded", T.StringType())], prepare)
