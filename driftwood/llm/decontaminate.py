"""Finds benchmark items in documents, also where up to a fifth of the words are changed.

Item-sized windows of a document are compared with the items by hashing. A random walk through
a window's words (the CGK embedding) turns few insertions, deletions and changes of words into
few differing places; two places near each other make a hash. Longer items have fewer equal
places, so their samples are repeated more often: as often as finds `RECALL` of the passages with
all allowed changes. Every match is verified by its exact edit distance in words.

Not every place starts a window: a passage within `k` edits of an item keeps at least one of
any `k + 1` of the item's words, so windows are laid only where one of its `k + 1` rarest words
stands, which loses nothing. Items of fewer than `least_words` words can't be told from ordinary
text and are ignored by default; with a lower number they are found where they stand exactly. Null
and empty items are never found, and null texts hold none. Equal items are all reported, and
repeated rows each.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.common import doc_texts, map_slices, release_memory, text_bytes
from driftwood.session import ship_package

SIMILARITY = 0.8
LEAST_WORDS = 5
RECALL = 0.99
PLACES_APART = 4
WINDOWS_AT_ONCE = 20_000
ITEMS_PER_PASS = 20_000
SEED_TABLE_BITS = 20

_WORD = re.compile(r"[^\W_]+")


def words_of(text: str) -> list[str]:
    """Letters and digits in lower case, word by word."""
    return _WORD.findall(text.lower())


def edit_distance_within(item: list[str], region: list[str]) -> tuple[int, int]:
    """The least word edits between `item` and any run of `region`, and where that run ends."""
    # Myers' algorithm: bit i of `more` and `less` is the change from row i to row i + 1 of the distance table.
    places: dict[str, int] = defaultdict(int)
    for row, word in enumerate(item):
        places[word] |= 1 << row
    every, last = (1 << len(item)) - 1, 1 << len(item) >> 1
    more, less = every, 0
    distance = best = len(item)
    end = 0
    for column, word in enumerate(region, 1):
        same = places.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(across | more)), more & across
        distance += bool(up & last) - bool(down & last)
        up, down, same = up << 1, down << 1, same | less
        more, less = every & (down | ~(same | up)), every & up & same
        if distance < best:
            best, end = distance, column
    return best, end


def repetition(seed: int, number: int, steps: int) -> tuple[float, np.ndarray]:
    """Where in a walk a repetition samples, as a share of it, and its random multipliers."""
    random = np.random.default_rng([seed, number])
    return random.random(), random.integers(1 << 63, size=steps, dtype=np.int64) | 1


def sampled_places(share: float, words):
    """The two steps that are compared in the walks through `words` words.

    They are near each other: where two walks are in step at one, they mostly are at the other.
    """
    first = (share * np.maximum(0, 2 * words - PLACES_APART)).astype(np.int64)
    return first, first + PLACES_APART


@lru_cache(maxsize=None)
def repetitions_for(words: int, edits: int, seed: int) -> int:
    """How many repetitions find `RECALL` of the passages that have `edits` edits in `words` words.

    Trial walks through copies with words replaced, deleted or inserted tell how often the
    sampled places are equal; the kind of edit that is missed most counts. Deleted and inserted
    words shift the rare words around them, so such a passage has several windows of its own,
    one for four edits by a careful count, and each may find it.
    """
    random = np.random.default_rng(seed)
    copies, walks = 30, 50
    # Each word of an item is its number, any other word -1, and the end `words`.
    texts = np.full((3, copies, words + 1), -1)
    texts[..., words] = words
    for copy in range(copies):
        places = np.sort(random.permutation(words)[:edits])
        texts[0, copy, :words] = np.arange(words)
        texts[0, copy, places] = -1
        texts[1, copy, : words - edits] = np.delete(np.arange(words), places)
        texts[2, copy, :words] = np.insert(np.arange(words), places, -1)[:words]
    texts = texts.reshape(3 * copies, words + 1)
    at = np.zeros((2, 3 * copies, walks), dtype=np.int64)
    equal = np.empty((2 * words + PLACES_APART, 3 * copies, walks), dtype=bool)
    for now in equal:
        item, copy = np.minimum(at, words)
        now[:] = item == np.take_along_axis(texts, copy, axis=1)
        moves = random.integers(2, size=at.shape)
        moves[1] = np.where(now, moves[0], moves[1])
        at += moves
    windows = np.array([[1], [1 + edits // 4], [1 + edits // 4]])
    missed, number = np.ones((3, copies)), 0
    while (missed**windows).mean(axis=1).max() > 1 - RECALL:
        first, second = sampled_places(repetition(seed, number, 0)[0], np.int64(words))
        missed *= 1 - (equal[first] & equal[second]).mean(axis=1).reshape(3, copies)
        number += 1
    return number


class Matcher:
    """Searches texts for a set of items."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, least_words: int = LEAST_WORDS, seed: int = 7):
        least_words = max(1, least_words)
        self.items = [(item_id, words) for item_id, text in items if len(words := words_of(text or "")) >= least_words]
        self.edits = [int((1 - similarity) * len(words) + 1e-9) for _, words in self.items]
        commonness = Counter(word for _, words in self.items for word in set(words))
        self.seeds: dict[str, set[tuple[int, int]]] = defaultdict(set)
        for (_, words), edits in zip(self.items, self.edits):
            rare = sorted(range(len(words)), key=lambda i: (commonness[words[i]], -len(words[i]), i))
            for offset in rare[: edits + 1]:
                self.seeds[words[offset]].add((offset, len(words)))
        self.seed_table = np.zeros(1 << SEED_TABLE_BITS, dtype=bool)
        self.seed_table[self._symbols(list(self.seeds)) & ((1 << SEED_TABLE_BITS) - 1)] = True
        longest = max((len(words) for _, words in self.items), default=0)
        self.needed = np.zeros(longest + 1, dtype=np.int64)
        for size in {len(words) for _, words in self.items}:
            # Rounded up, so that few lengths need trial walks.
            unit = 1 << max(0, size.bit_length() - 3)
            rounded = -(-size // unit) * unit
            self.needed[size] = repetitions_for(rounded, int((1 - similarity) * rounded + 1e-9), seed)
        self.repetitions = [repetition(seed, number, 2 * longest) for number in range(self.needed.max())]
        self.buckets: dict[int, list[int]] = defaultdict(list)
        if self.items:
            symbols = self._symbols([word for _, words in self.items for word in words])
            sizes = np.array([len(words) for _, words in self.items])
            for numbers, hashes in self.hashes(symbols, np.cumsum(sizes) - sizes, sizes):
                for number, value in zip(numbers.tolist(), hashes.tolist()):
                    self.buckets[value].append(number)
        self.bucket_keys = np.array(sorted(self.buckets), dtype=np.int64)

    @staticmethod
    def _symbols(words: list[str]) -> np.ndarray:
        # Python's string hash: the same for items and texts, which one process handles.
        return np.fromiter(map(hash, words), dtype=np.int64, count=len(words))

    def hashes(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        """For every repetition, the windows of `symbols` whose length needs it, and their hashes."""
        symbols = np.append(symbols, 0)
        needed, all_starts, all_sizes = self.needed[sizes], starts, sizes
        for number, (share, walk) in enumerate(self.repetitions[: needed.max()]):
            chosen = np.flatnonzero(needed > number)
            starts, sizes, windows = all_starts[chosen], all_sizes[chosen], np.arange(len(chosen))
            places = sampled_places(share, sizes)
            steps = int(places[1].max()) + 1
            at = np.zeros(len(starts), dtype=np.int64)
            seen = np.empty((steps, len(starts)), dtype=np.int64)
            for step in range(steps):
                current = np.where(at < sizes, symbols[np.minimum(starts + at, len(symbols) - 1)], 0)
                seen[step] = current
                # The walk moves on or stays, by a random bit of the step and the word.
                at += (current * walk[step]) >> 62 & 1
            value = sizes * np.int64(0x9E3779B97F4A7C1)
            for place in places:
                value = (value ^ seen[place, windows]) * np.int64(0x2545F4914F6CDD1D)
                value ^= value >> 29
            yield chosen, value ^ walk[0]

    def best_place(self, number: int, words: list[str], starts: list[int]) -> tuple[int, int]:
        """The fewest edits between an item and a text near any of the windows, and the first word there."""
        item, edits = self.items[number][1], self.edits[number]
        for start in starts:
            if words[start : start + len(item)] == item:
                return 0, start
        best = (len(item), 0)
        # Windows whose surroundings overlap are verified together, so no word is compared twice.
        first = last = starts[0]
        for start in [*starts[1:], None]:
            if start is not None and start - last <= len(item) + 2 * edits:
                last = start
                continue
            begin = max(0, first - edits)
            distance, end = edit_distance_within(item, words[begin : last + len(item) + edits])
            best = min(best, (distance, begin + max(0, end - len(item))))
            first = last = start
        return best

    def find(self, texts: list[str]) -> list[tuple[int, int, int, int]]:
        """`(text number, item id, first word, edits)` of the best place of every item found."""
        if not self.items:
            return []
        split = [words_of(text) for text in texts]
        bounds = np.concatenate([[0], np.cumsum([len(words) for words in split])])
        symbols = self._symbols([word for words in split for word in words])
        marked = np.flatnonzero(self.seed_table[symbols & ((1 << SEED_TABLE_BITS) - 1)])
        owners = np.searchsorted(bounds, marked, side="right") - 1
        windows = set()
        for place, owner in zip(marked.tolist(), owners.tolist()):
            first = int(bounds[owner])
            for offset, size in self.seeds.get(split[owner][place - first], ()):
                windows.add((max(place - offset, first), size, owner))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        # By length: short windows need fewer steps and repetitions.
        ordered = np.array(sorted(windows, key=lambda window: (window[1], window[0])), dtype=np.int64).reshape(-1, 3)
        for begin in range(0, len(ordered), WINDOWS_AT_ONCE):
            starts, sizes, owners = ordered[begin : begin + WINDOWS_AT_ONCE].T
            sizes_in_text = np.minimum(sizes, bounds[owners + 1] - starts)
            candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
            for chosen, hashes in self.hashes(symbols, starts, sizes):
                slot = np.minimum(np.searchsorted(self.bucket_keys, hashes), len(self.bucket_keys) - 1)
                for hit in np.flatnonzero(self.bucket_keys[slot] == hashes).tolist():
                    window = chosen[hit]
                    owner = int(owners[window])
                    for number in self.buckets[int(hashes[hit])]:
                        if sizes_in_text[window] >= sizes[window] - 2 * self.edits[number]:
                            candidates[owner, number].add(int(starts[window] - bounds[owner]))
            for (owner, number), places in candidates.items():
                best = self.best_place(number, split[owner], sorted(places))
                if best[0] <= self.edits[number]:
                    found[owner, number] = min(best, found.get((owner, number), best))
        return [(owner, self.items[number][0], start, distance) for (owner, number), (distance, start) in sorted(found.items())]


def item_blocks(items: DataFrame, per_pass: int):
    """The items in blocks of bounded size, each small enough for every task."""
    rows: list[tuple[int, str]] = []
    for row in items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string")).toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == per_pass:
            yield rows
            rows = []
    if rows:
        yield rows


def matches(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, per_pass: int = ITEMS_PER_PASS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """`doc_id`, `item_id`, `first_word` and `edits` of every item in every document.

    Items are searched in blocks of `per_pass`, each with a pass over the documents.
    """
    schema = "doc_id long, item_id long, first_word long, edits long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, per_pass):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def task(shared=shared):
            matcher = Matcher(shared.value, similarity, least_words)

            def step(batch):
                ids = batch["doc_id"].to_pylist()
                found = matcher.find([text.decode("utf-8", "replace") for text in batch["text"].to_pylist()])
                rows = [(ids[owner], *rest) for owner, *rest in found]
                columns = list(zip(*rows)) or [()] * 4
                names = ["doc_id", "item_id", "first_word", "edits"]
                return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=names)

            return step

        result = result.union(map_slices(doc_texts(docs), "text", schema, task))
    return result


def absent(block: Broadcast, similarity: float, least_words: int):
    """A column function telling whether a text holds none of the items."""

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(block.value, similarity, least_words)
        for texts in batches:
            keep = np.ones(len(texts), dtype=bool)
            for start in range(0, len(texts), 1000):
                part = [text.decode("utf-8", "replace") for text in texts.iloc[start : start + 1000]]
                keep[[start + found[0] for found in matcher.find(part)]] = False
            release_memory()
            yield pd.Series(keep)

    return clean


def drop_contaminated(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, per_pass: int = ITEMS_PER_PASS, least_words: int = LEAST_WORDS
) -> DataFrame:
    """The documents in which no item is found, with all their columns."""
    ship_package(docs.sparkSession)
    for block in item_blocks(items, per_pass):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.where(absent(shared, similarity, least_words)(text_bytes()))
    return docs
