"""Byte-level BPE: encode texts to token ids and decode them again.

Merges are replayed over many distinct words at once. An inverted index maps each possible merge to
the positions where it applies; merges run in rank order, and each one looks only at the neighbours
of the symbols it joined. Every worker keeps the words it has encoded in a cache of bounded size, so
no data is shuffled.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"

# How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

REPLAYED_CHARS = 2_000_000  # texts whose new words are merged together
CACHED_WORDS = 300_000  # a cache starts anew beyond this size
INDEXED_RANKS = 512  # merges indexed at a time
DECODED_IDS = 1_000_000  # ids decoded at a time


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file; all 256 single bytes must be among them."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    missing = [b for b in range(256) if bytes([b]) not in ranks]
    if missing:
        raise ValueError(f"{path} lacks the single bytes {missing[:5]}")
    return ranks


class Merges:
    """All merges of a vocabulary, as sorted pairs of token ids with the id each pair becomes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.end = max(ranks.values()) + 1  # stands between words; also means "no merge"
        halves = [
            (ranks[token[:i]] * (self.end + 1) + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = np.array(sorted(halves), np.int64).reshape(-1, 2).T
        self.pairs, self.merged = np.append(pairs, np.iinfo(np.int64).max), np.append(merged, self.end).astype(np.int32)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * np.int64(self.end + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.merged[at], self.end)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """Packed token ids of each word, by applying every merge to all words in rank order."""
    end = merges.end
    data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
    ends = np.cumsum([0, *(len(w) + 1 for w in words)])  # the zeros before, between and after them
    token = merges.single[data]
    token[ends] = end
    after = np.arange(1, len(token) + 1)
    before = np.arange(-1, len(token) - 1)
    merge = np.append(merges.of(token[:-1], token[1:]), np.int32(end))  # what each symbol and the next become
    early = []  # places where a merge made an earlier one possible

    found = np.flatnonzero(merge < end)
    waiting = [(merge[found], found)]
    for top in range(INDEXED_RANKS, end + INDEXED_RANKS, INDEXED_RANKS):
        ranks, places = map(np.concatenate, zip(*waiting))
        now = ranks < top
        waiting = [(ranks[~now], places[~now])]
        index = inverted(ranks[now], places[now])
        due = list(index)
        heapify(due)
        while due:
            rank = heappop(due)
            places = index.pop(rank)
            left = places[0] if len(places) == 1 else np.sort(np.concatenate(places))
            able = merge[left] == rank  # a merge nearby may have taken one of the two symbols
            able[1:] &= left[1:] != left[:-1]
            left = left[able]
            right = after[left]
            if (merge[right] == rank).any():  # as in "aaa": the first two go together
                left = leftmost(left, after)
                right = after[left]
            if not len(left):
                continue
            beyond = after[right]
            token[left], token[right], merge[right] = rank, -1, end
            after[left], before[beyond] = beyond, left
            i = np.concatenate((before[left], left))
            new = merge[i] = merges.of(token[i], token[after[i]])
            i, new = i[new < end], new[new < end]
            if len(new) and new.min() < top:
                if new.min() < rank:
                    early.append(i[new < rank])
                for r, places in inverted(new[new < top], i[new < top]).items():
                    if r not in index:
                        heappush(due, r)
                        index[r] = []
                    index[r] += places
                i, new = i[new >= top], new[new >= top]
            waiting.append((new, i))

    kept = np.flatnonzero((token >= 0) & (token < end))
    cuts = (4 * np.searchsorted(kept, ends)).tolist()
    packed_ids = token[kept].astype("<u4").tobytes()
    found = [packed_ids[i:j] for i, j in zip(cuts, cuts[1:])]
    for k in np.unique(np.searchsorted(ends, np.concatenate(early))) if early else ():
        found[k - 1] = merge_alone(words[k - 1], merges.ranks)
    return found


def inverted(ranks: np.ndarray, places: np.ndarray) -> dict[int, list[np.ndarray]]:
    """Places by rank."""
    if not len(ranks):
        return {}
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
    return {
        r: [places[i:j]]
        for r, i, j in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)])
    }


def leftmost(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The places left when each, from the left, takes the symbol after it."""
    chosen, taken = [], -1
    for place in places.tolist():
        if place != taken:
            chosen.append(place)
            taken = after[place]
    return np.array(chosen)


def merge_alone(word: bytes, ranks: dict[bytes, int]) -> bytes:
    """Packed ids of one word, by the first lowest merge at a time."""
    symbols = [word[i : i + 1] for i in range(len(word))]
    while True:
        able = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in ranks]
        if not able:
            return packed([ranks[s] for s in symbols])
        i = min(able)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


def some_at_a_time(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``REPLAYED_CHARS`` characters; a longer text stays whole."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= REPLAYED_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


class Encoder:
    """Encodes texts with a cache of encoded words.

    A word here is what stands between two single spaces. Such a space always opens a new match of
    the split pattern, so words can be encoded one by one, each with the space before it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.merges = Merges(ranks)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}  # word -> ids, with the space before it
        self.pieces: dict[str, bytes] = {}  # match of the split pattern -> ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for some in some_at_a_time(texts) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        new = set()
        for text in texts:
            new.update(w for w in text.split(" ")[1:] if w not in self.known)
        irregular = {w for w in new if not w or w != w.strip()}  # beside more white space
        split = {w: self.split.findall(" " + w) for w in new - irregular}
        whole = {}
        for i, text in enumerate(texts):
            first, *words = text.split(" ")
            if words and (not first or first != first.strip() or not irregular.isdisjoint(words)):
                whole[i] = self.split.findall(text)
            else:
                split[i] = self.split.findall(first)
        self._merge({*chain.from_iterable(chain(split.values(), whole.values()))})
        ids_of = self.pieces.__getitem__
        join = lambda pieces: b"".join(map(ids_of, pieces)) if len(pieces) != 1 else ids_of(pieces[0])
        firsts = {i: join(split.pop(i)) for i in range(len(texts)) if i in split}
        self.known.update((word, join(pieces)) for word, pieces in split.items())
        return [
            join(whole[i])
            if i in whole
            else firsts[i] + b"".join(map(self.known.__getitem__, text.split(" ")[1:]))
            for i, text in enumerate(texts)
        ]

    def _merge(self, pieces: set[str]) -> None:
        """Adds the pieces to the cache."""
        merge = []
        for piece in pieces:
            if piece not in self.pieces:
                data = piece.encode()
                whole = self.merges.ranks.get(data)
                if whole is None:
                    merge.append((piece, data))
                else:
                    self.pieces[piece] = packed([whole])
        if merge:
            names, data = zip(*merge)
            self.pieces.update(zip(names, replay_merges(list(data), self.merges)))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """Bytes of packed ids, in slices, so that a long text needs little memory."""
    step = 4 * DECODED_IDS
    return b"".join(
        b"".join(map(tokens.__getitem__, np.frombuffer(ids[i : i + step], "<u4").tolist()))
        for i in range(0, len(ids), step)
    )


def with_token_ids(
    spark: SparkSession, docs: DataFrame, ranks_path: str, text: str = "text"
) -> DataFrame:
    """Adds ``token_ids`` (packed little-endian 32-bit ids) and ``decoded`` (their bytes).

    A null text counts as empty and gives no ids. Columns of these two names are replaced; all
    others stay. ``ranks_path`` is read on the driver and broadcast: a vocabulary has a fixed size.
    A worker holds the strings and ids of some texts at a time, not those of a whole Arrow batch.
    """
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("token_ids binary, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        tokens = {rank: token for token, rank in shared.value.items()}
        for texts in batches:
            for some in some_at_a_time(t.as_py() or "" for t in texts):
                ids = encoder.encode(some)
                decoded = [decode_ids(i, tokens) for i in ids]
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["token_ids", "decoded"]
                )

    rest = docs.drop("token_ids", "decoded")
    coded = rest.withColumn("_coded", encode(F.col(text)))
    return coded.select(*(F.col(f"`{c}`") for c in rest.columns), "_coded.token_ids", "_coded.decoded")


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def n_tokens(ids: Column) -> Column:
    return F.shiftright(F.octet_length(ids).cast("long"), 2)
