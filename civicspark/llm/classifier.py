"""A quality classifier on learned subword vectors.

Words, pairs of neighbouring words and character n-grams are hashed to rows of
a table of vectors.  A document is the mean of its rows; a softmax layer turns
the mean into class probabilities.  Both are learned by stochastic gradient
descent from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table, slices, texts
from civicspark.llm.hashing import BYTE_VALUES, mixed, stretches, text_bytes, word_spans
from civicspark.session import ship_package

TABLE_BITS, WIDTH = 18, 8
NGRAMS = (2, 3, 4)
#: Labelled documents that a model learns from at most.
FIT_ROWS = 4000


def features(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Table rows of all texts, kind by kind, and where those of each text start and stop.

    Between one text's stop and the next one's start lie pairs and n-grams that
    cross the border; they belong to no text.

    A word that repeats the one before counts as one feature of its own,
    whatever the word: runs of repeats are junk in any vocabulary.
    """
    starts, stops, words = word_spans(data, ends)
    shift = np.uint64(64 - TABLE_BITS)
    hashes = stretches(BYTE_VALUES[data], starts, stops)
    yield hashes >> shift, words[:-1], words[1:]
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) else hashes
    pairs[hashes[:-1] == hashes[1:]] = 1
    yield pairs >> shift, *_within(words, 2)
    packed = data.astype(np.uint64)
    for n in NGRAMS:
        runs = np.full(max(0, len(data) - n + 1), n, np.uint64)
        for k in range(n):
            runs |= packed[k:k + len(runs)] << np.uint64(8 * k + 8)
        yield runs * np.uint64(0x9E3779B97F4A7C15) >> shift, *_within(ends, n)


def _within(ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``n`` parts inside each text start and stop; equal where a text has fewer parts."""
    stops = np.maximum(ends[1:] - (n - 1), ends[:-1])
    return np.where(stops > ends[:-1], ends[:-1], 0), np.where(stops > ends[:-1], stops, 0)


def fit(cells: pa.Array, labels: np.ndarray, rounds: int = 6, rate: float = 0.5, batch: int = 32, seed: int = 5
        ) -> np.ndarray:
    """Trains on the given texts and returns, per table row, how far it speaks for label 1.

    With two classes and a linear last layer, the mean of these numbers is the
    difference of the class scores, so scoring needs no vectors any more.
    """
    rng = np.random.default_rng(seed)
    documents = []
    for k in range(len(cells)):
        data, ends = text_bytes(cells.slice(k, 1))
        rows, counts = np.unique(np.concatenate([rows for rows, _, _ in features(data, ends)]).astype(np.int64), return_counts=True)
        documents.append((rows, (counts / max(1, counts.sum())).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << TABLE_BITS, WIDTH)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (WIDTH, 2)).astype(np.float32), np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)[labels]
    batches = -(-len(documents) // batch)
    speed, steps = np.full(len(vectors), 1e-8, np.float32), rounds * batches
    for step in range(steps):
        if step % batches == 0:
            order = rng.permutation(len(documents))
        chosen = order[step % batches * batch:][:batch]
        means = np.stack([documents[i][1] @ vectors[documents[i][0]] for i in chosen])
        scores = means @ layer + bias
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        errors = chances / chances.sum(axis=1, keepdims=True) - targets[chosen]
        now, back = rate * (1 - step / steps), errors @ layer.T
        layer -= now * means.T @ errors / len(chosen)
        bias -= now * errors.mean(axis=0)
        for i, gradient in zip(chosen, back):
            rows, weights = documents[i]
            speed[rows] += (weights * weights) * float(gradient @ gradient)  # rare rows learn as fast as common ones
            vectors[rows] -= (now * 0.1 * weights / np.sqrt(speed[rows]))[:, None] * gradient
    table = vectors @ (layer[:, 1] - layer[:, 0])
    slope, offset = _calibrated(np.array([weights @ table[rows] for rows, weights in documents]), labels)
    return (slope * table + offset).astype(np.float32)


def _calibrated(scores: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float]:
    """The slope and offset that turn scores into log odds: logistic regression by Newton's method."""
    spread = scores.std() + 1e-12
    x, at = np.stack([(scores - scores.mean()) / spread, np.ones(len(scores))]), np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        curve = (x * chance * (1 - chance)) @ x.T + penalty * np.eye(2)
        at -= np.linalg.solve(curve, x @ (chance - labels) + penalty * at)
    return at[0] / spread, at[1] - at[0] * scores.mean() / spread


def score(docs: DataFrame, labelled: DataFrame, fit_rows: int = FIT_ROWS, fit_chars: int = 50_000) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row of ``docs``.

    ``labelled`` holds the rows to learn from: ``text`` and ``label`` (0 or 1).
    At most ``fit_rows`` of them, of up to ``fit_chars`` characters each, are
    taken to the driver, in the order of a hash of the text; that bounds the
    model's training whatever the size of the table.  Rows without a text or a
    label are not learned from.  Scores cover whole texts.  An empty or null
    text has no features and gets the share of label 1; so does every text if
    there is nothing to learn from, then with a share of a half.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = (labelled.where(F.col("label").isin(0, 1) & (F.length("text") <= fit_chars))
              .select("text", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(fit_rows).toArrow().combine_chunks())
    labels = sample.column("label").to_numpy()
    share = (labels.sum() + 1) / (len(labels) + 2)
    plain = float(np.log(share / (1 - share)))
    table = np.full(1 << TABLE_BITS, plain, np.float32)
    if 0 < labels.sum() < len(labels):
        table = fit(sample.column("text").chunk(0), labels)
    weights = spark.sparkContext.broadcast(table)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "text"):
            data, ends = text_bytes(part.column("text"))
            total, count = np.zeros(part.num_rows), np.zeros(part.num_rows)
            for found, starts, stops in features(data, ends):
                sums = np.concatenate(([0], np.cumsum(weights.value[found], dtype=np.float64)))
                total += sums[stops] - sums[starts]
                count += stops - starts
            odds = np.where(count > 0, total / np.maximum(count, 1), plain)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-odds)))], ["doc_id", "score"])

    return texts(docs).mapInArrow(batches, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of the id: never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts with their quality label: ``rows`` labels at most, in the order of a hash of the id, none of the held-out third.

    The choice falls on the labels alone.  Few as they are, they go to the documents, which are neither moved nor sorted.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
             .select(F.col("doc_id").alias("of"), F.col("quality").alias("label"))
             .orderBy(F.xxhash64("of"), "of", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("of")).select("text", "label")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out, its quality score, and the label that the score predicts."""
    docs = read_table(spark, root, "documents")
    scored = score(docs, quality_labels(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
