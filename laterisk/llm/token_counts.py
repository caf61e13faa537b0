"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie over bytes. Where a node has no way on, its failure link leads to the node of
what is still unmatched, and a count says how many tokens are complete by then. So each byte is read
once, however often a longest match has to be given up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laterisk.llm.bpe import SPLIT_PATTERN, read_ranks

CACHED_WORDS = 500_000
ROOT = 0


class LongestMatch:
    """Counts the tokens of a word; a word with an unmatched rest counts as one unknown token."""

    def __init__(self, tokens: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        whole = {ROOT: False}
        for token in tokens:
            node = ROOT
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    whole[len(self.next)] = False
                    self.next.append({})
                node = self.next[node][byte]
            whole[node] = node != ROOT
        self.fail: list[int | None] = [None] * len(self.next)
        self.done = [0] * len(self.next)
        nodes = deque([ROOT])
        while nodes:
            parent = nodes.popleft()
            for byte, node in self.next[parent].items():
                nodes.append(node)
                if whole[node]:
                    self.fail[node], self.done[node] = ROOT, 1
                    continue
                rest, done = self.fail[parent], self.done[parent]
                while rest is not None and byte not in self.next[rest]:
                    rest, done = self.fail[rest], done + self.done[rest]
                if rest is not None:
                    self.fail[node], self.done[node] = self.next[rest][byte], done

    def count(self, word: bytes) -> int:
        node, done = ROOT, 0
        for byte in word:
            while byte not in self.next[node]:
                done += self.done[node]
                node = self.fail[node]
                if node is None:
                    return 1
            node = self.next[node][byte]
        while node != ROOT:
            done += self.done[node]
            node = self.fail[node]
            if node is None:
                return 1
        return done


class TextCounter:
    """Counts the tokens of texts; words between single spaces are counted once and kept."""

    def __init__(self, tokens: Iterable[bytes]):
        self.automaton = LongestMatch(tokens)
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        first, *words = text.split(" ")
        new = {w for w in words if w not in self.known}
        if words and (not first or first != first.strip() or any(not w or w != w.strip() for w in new)):
            return self._count(text)  # more white space than single spaces
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self._count(" " + word)
        return self._count(first) + sum(map(self.known.__getitem__, words))

    def _count(self, text: str) -> int:
        return sum(self.automaton.count(piece.encode()) for piece in self.split.findall(text))


def with_token_counts(
    spark: SparkSession, docs: DataFrame, ranks_path: str, text: str = "text"
) -> DataFrame:
    """Adds ``n_tokens``: tokens of the text when each match of the split pattern is cut greedily.

    Null and empty texts have 0. A column called ``n_tokens`` is replaced. The vocabulary is read on
    the driver and broadcast: its size is fixed.
    """
    shared = spark.sparkContext.broadcast(list(read_ranks(ranks_path)))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))
