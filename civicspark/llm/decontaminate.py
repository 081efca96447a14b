"""Finds benchmark items in documents, also where words were changed, added or dropped.

An item counts as leaked where some passage is within ``1 - similarity`` of its
length in word edits.  The search has three steps, all inside one pass over the texts:

1. Cut an item into one piece more than the edits it may have: one piece must
   be intact.  Only around such pieces are windows of the item's size looked at.
2. Each window takes a random walk over its words that stands still or moves on
   by a coin drawn from step and word (the CGK embedding).  Close word sequences
   fall into step again after an edit, so they agree in many steps.  A few
   sampled steps make a key, and windows and items meet in equal keys.  The walk
   is repeated until the wanted recall is reached on edited copies of the items.
3. The edit distance of every meeting pair is worked out exactly.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table, slices, texts
from civicspark.llm.hashing import BYTE_VALUES, mixed, stretches, text_bytes, word_spans
from civicspark.session import ship_package

SAMPLED, MOST_WALKS = 2, 64
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_RESULT = "doc_id long, item_id long, first_word long, n_words long, edits long, similarity double"


def lowered_words(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, A-Z lower-cased, and where the words of each text end."""
    data, ends = text_bytes(cells)
    starts, stops, words = word_spans(data, ends)
    return stretches(BYTE_VALUES[_LOWER[data]], starts, stops), words


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, walks: int) -> np.ndarray:
    """A key per window and walk: what the walk sees at its sampled steps."""
    padded = np.append(words, np.uint64(0))
    rng = np.random.default_rng(size)
    steps = np.sort(rng.integers(0, 2 * size, (SAMPLED, walks)), axis=0)
    at = np.zeros((len(starts), walks), np.int64)
    keys = np.full(at.shape, size, np.uint64) + np.arange(walks, dtype=np.uint64) * np.uint64(1 << 32)
    for step in range(int(steps.max()) + 1):
        seen = np.where(at < size, padded[np.minimum(starts[:, None] + at, len(words))], np.uint64(0))
        for sampled in steps:
            keys = np.where(sampled == step, mixed(keys ^ seen), keys)
        coins = mixed(seen + np.uint64(step * 0x9E3779B9) + np.arange(walks, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        at += (coins >> np.uint64(63)).astype(np.int64)
    return keys


def closest(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a part of ``text``, and where the first such part ends.

    All rows of a column of the distance table are one integer each (Myers).
    """
    full, top, where = (1 << len(item)) - 1, 1 << len(item) - 1, {}
    for k, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << k
    plus, minus, edits = full, 0, len(item)
    best = (edits, 0)
    for end, word in enumerate(text, 1):
        same = where.get(word, 0)
        flat = ((same & plus) + plus ^ plus) | same | minus
        up, down = minus | ~(flat | plus) & full, plus & flat
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(flat | up) & full, up & flat
        best = min(best, (edits, end))
    return best


def _edited(item: list[int], edits: int, rng: random.Random) -> list[int]:
    item = list(item)
    for _ in range(edits):
        at, kind = rng.randrange(len(item)), rng.randrange(3)
        item[at:at + (kind > 0)] = [rng.getrandbits(62)] * (kind < 2)
    return item


@dataclass
class Items:
    """Benchmark items, their intact pieces, and their keys in every walk."""

    ids: list[int]
    words: list[list[int]]
    edits: list[int]
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: hash, item, place in the item
    keys: dict[int, dict[int, list[int]]]  # by item length: key to items
    walks: int

    @classmethod
    def index(cls, ids: list[int], items: list[str], similarity: float, recall: float, min_words: int) -> Items:
        values, ends = lowered_words(pa.array(items, pa.string()))
        found = [(i, values[a:b]) for i, a, b in zip(ids, ends[:-1], ends[1:]) if b - a >= min_words]
        edits = [int(len(w) * (1 - similarity) + 1e-9) for _, w in found]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for k, ((_, words), most) in enumerate(zip(found, edits)):
            size = len(words) // (most + 1)
            places = np.arange(most + 1) * len(words) // (most + 1)
            pieces.setdefault(size, []).extend(
                (int(h), k, int(p)) for h, p in zip(stretches(words, places, places + size), places))
        walks = cls._enough([w for _, w in found], edits, recall)
        keys: dict[int, dict[int, list[int]]] = {}
        for k, (_, words) in enumerate(found):
            table = keys.setdefault(len(words), {})
            for key in set(walk_keys(words, np.zeros(1, np.int64), len(words), walks)[0].tolist()):
                table.setdefault(key, []).append(k)
        return cls([i for i, _ in found], [w.tolist() for _, w in found], edits,
                   {n: tuple(np.array(c, t) for c, t in zip(zip(*sorted(p)), (np.uint64, np.int64, np.int64)))
                    for n, p in pieces.items()}, keys, walks)

    @staticmethod
    def _enough(items: list[np.ndarray], edits: list[int], recall: float, trials: int = 300) -> int:
        """How many walks find the wanted share of copies that have as many edits as are allowed."""
        rng, first = random.Random(3), []
        for _ in range(trials if items else 0):
            k = rng.randrange(len(items))
            copy = np.array(_edited(items[k].tolist(), edits[k], rng), np.uint64)
            start, size = np.zeros(1, np.int64), len(items[k])
            met = walk_keys(items[k], start, size, MOST_WALKS)[0] == walk_keys(copy, start, size, MOST_WALKS)[0]
            first.append(int(np.argmax(met)) + 1 if met.any() else MOST_WALKS)
        return int(np.quantile(first, recall, method="higher")) if first else 1

    def leaks(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first word, words and edits of the closest passage for each leaked item."""
        windows: set[tuple[int, int, int]] = set()
        for size, (hashes, item, place) in self.pieces.items():
            runs = stretches(words, slice(0, max(0, len(words) - size + 1)), slice(min(size, len(words) + 1), len(words) + 1)) \
                if len(words) >= size else words[:0]
            low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
            for at in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(ends, at, side="right")) - 1
                for k in range(low[at], high[at]):
                    windows.add((text, len(self.words[item[k]]), at - int(place[k]), self.edits[item[k]]))
        met: dict[tuple[int, int], set[int]] = {}
        by_size: dict[int, set[tuple[int, int]]] = {}
        for text, size, start, slack in windows:
            begins = range(max(int(ends[text]), start - slack), min(int(ends[text + 1]), start + slack + 1))
            by_size.setdefault(size, set()).update((text, s) for s in begins)
        for size, starts in by_size.items():
            places, table = sorted(starts), self.keys[size]
            for (text, start), keys in zip(places, walk_keys(words, np.array([s for _, s in places], np.int64), size, self.walks).tolist()):
                for key in table.keys() & set(keys):
                    for k in table[key]:
                        met.setdefault((text, k), set()).add(start)
        for (text, k), starts in met.items():
            best, upto = None, -1
            for start in sorted(starts):
                if start < upto:
                    continue  # the last passage looked at reaches this far
                size, slack = len(self.words[k]), self.edits[k]
                begin, upto = max(int(ends[text]), start - slack), min(int(ends[text + 1]), start + size + 2 * slack)
                passage = words[begin:upto].tolist()
                edits, end = closest(self.words[k], passage)
                if edits <= slack and (best is None or edits < best[0]):
                    # Read backwards from its end, the same passage shows where it starts.
                    length = closest(self.words[k][::-1], passage[:end][::-1])[1]
                    best = (edits, begin + end - length - int(ends[text]), length)
                upto = start + slack + 1
            if best:
                yield text, k, best[1], best[2], best[0]


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.99,
                    min_words: int = 5, block: int = 20_000) -> DataFrame:
    """One row per document and benchmark item that it contains, with the closest passage.

    ``items`` holds ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``,
    the passage (``first_word``, ``n_words``), its ``edits`` and ``similarity``
    (1 minus edits per item word).  Words are compared with A-Z lower-cased.

    Items under ``min_words`` words, empty and null ones match nothing, as do
    documents without text.  Repeated items and documents are each reported.
    The index of ``block`` items goes to every task; a larger benchmark takes
    one pass over the documents for each block.  Either table may be empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").toLocalIterator()
    found = spark.createDataFrame([], _RESULT)
    while part := list(islice(rows, block)):
        index = spark.sparkContext.broadcast(
            Items.index([r[0] for r in part], [r[1] for r in part], similarity, recall, min_words))

        def batches(parts: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for part in slices(parts, "text"):
                leaks = list(known.leaks(*lowered_words(part.column("text"))))
                text, item, first, size, edits = (np.array(c, np.int64) for c in zip(*leaks)) if leaks else [np.zeros(0, np.int64)] * 5
                length = np.array([len(known.words[k]) for k in item], np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array([known.ids[k] for k in item], pa.int64()),
                     pa.array(first), pa.array(size), pa.array(edits), pa.array(1 - edits / length)],
                    [x.split()[0] for x in _RESULT.split(", ")])

        found = found.unionByName(texts(docs).mapInArrow(batches, _RESULT))
    return found


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the passage that matches it best."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
