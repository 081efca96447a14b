"""Token ids of a corpus in a compact binary table, and the way back.

The table is a folder of Parquet files.  ``code/`` holds the Huffman code built
from the counts of all ids.  ``ids/`` holds one row per document in ascending
``doc_id`` order: its packed ids, the bit offset of every 256th id, from which
decoding can start anywhere, and how many ids of the same file come before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.llm import huffman
from civicspark.llm.common import read_table, slices, stored, texts
from civicspark.session import job_path, new_run_id, ship_package

#: Words that a Python worker remembers with their ids, and the longest that it keeps.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 64
#: Where a closing run of ASCII marks, apostrophes aside, follows an ASCII letter.
_CLOSING = re.compile(rb"(?<=[a-z])(?=[!-&(-/:-@\[-`{-~]+(?:[\x20\t-\r]|$))")

_IDS = "doc_id long, file int, before long, n_tokens long, data binary, marks binary"


class WordTokenizer:
    """Encodes texts word by word, each different word once.

    This gives the ids of the whole text for tokenizers that lower-case, drop
    white space and never join a letter with a mark that follows it.  Texts with
    an added token's content, in any case, are encoded whole: the tokenizer looks
    for these before it does anything else.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.added = [x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _words(self, text: bytes) -> list[bytes]:
        lower = text.lower()
        return [text] if any(x in lower for x in self.added) else _CLOSING.sub(b" ", lower).split()

    def _forget(self) -> None:
        # The end of a text is a word of its own: no word holds a line break.
        self.known: dict[bytes, int] = {b"\n": 0}
        self.ids, self.ends = np.array([self.end_id], np.uint32), np.array([0, 1], np.int64)

    def _learn(self, words: list[bytes]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        self.known.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))

    def __call__(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, the end id after each, and how many each text has."""
        if len(self.ends) > KNOWN_WORDS or len(self.ids) > 16 * KNOWN_WORDS:  # long words count too, though not known any more
            self._forget()
        words = [x for text in batch for x in (*self._words(text), b"\n")]
        if new := list(set(words).difference(self.known)):
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[at + 1] - upto, sizes) + np.arange(int(upto[-1]))]
        return ids, np.diff(upto[at == 0], prepend=0)


@lru_cache(1)
def _tokenizer(path: str, end_id: int) -> WordTokenizer:
    """One per Python worker: its later tasks know the words of the earlier ones."""
    return WordTokenizer(path, end_id)


def _cells(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """``data`` cut into binary cells of ``sizes`` bytes."""
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all binary cells in a row, and the size of each cell."""
    ends = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset:cells.offset + len(cells) + 1].astype(np.int64)
    return np.frombuffer(cells.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends)


def write_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenizes every document and writes the id table to ``path``, a folder not in use yet.

    A document's ids are those of its whole text and then ``end_id``; a null
    text has the end id alone.  Rows are ordered by ``doc_id``, nulls first;
    rows that share an id stay separate.  The ids are stored plainly first,
    as the code needs their counts, and tokenizing costs more than a second read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    narrow = max(end_id, *_tokenizer(tokenizer_file, end_id).tokenizer.get_vocab().values()) < 1 << 16
    plain_type, size = ("<u2", 2) if narrow else ("<u4", 4)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file, end_id)
        for part in slices(batches, "text"):
            ids, sizes = tokenizer([x.as_buffer().to_pybytes() for x in part.column("text")])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _cells(ids.astype(plain_type).view(np.uint8), sizes * size)],
                                             ["doc_id", "ids"])

    plain = stored(texts(docs).mapInArrow(tokenize, "doc_id long, ids binary"), "plain-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for part in slices(batches, "ids"):
            found = np.bincount(_joined(part.column("ids"))[0].view(plain_type), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # One row per id of the vocabulary, however large the corpus.
    counts = (plain.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id"))
    lengths = huffman.code_lengths(counts["n"].to_numpy()) if len(counts) else np.zeros(0, np.int64)
    code = huffman.Code.of(counts["id"].to_numpy(np.int64), lengths)
    spark.createDataFrame(list(zip(code.symbols.tolist(), code.lengths.tolist())), "id long, bits long") \
        .coalesce(1).write.parquet(f"{path}/code")
    encoder = spark.sparkContext.broadcast(code.encoder())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, file = 0, TaskContext.get().partitionId()
        for part in slices(batches, "ids"):
            ids, sizes = _joined(part.column("ids"))
            sizes = sizes // size
            data, run_bytes, marks, blocks = huffman.pack(ids.view(plain_type), sizes, encoder.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(sizes), file, np.int32)),
                 pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), _cells(data, run_bytes),
                 _cells(marks.astype("<i8").view(np.uint8), blocks * 8)],
                ["doc_id", "file", "before", "n_tokens", "data", "marks"])
            before += int(sizes.sum())

    (plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _IDS).write.parquet(f"{path}/ids"))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of an id table: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before.  ``ids`` holds the
    document's ids as little-endian unsigned 32-bit integers, ready for
    ``numpy.frombuffer(ids, "<u4")``.
    """
    ship_package(spark)
    code = spark.read.parquet(f"{path}/code").toPandas()
    decoder = spark.sparkContext.broadcast(
        huffman.Code.of(code["id"].to_numpy(np.int64), code["bits"].to_numpy(np.int64)).decoder())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "data"):
            data, run_bytes = _joined(part.column("data"))
            sizes = part.column("n_tokens").to_numpy(zero_copy_only=False)
            ids = huffman.unpack(data, np.cumsum(run_bytes) - run_bytes, sizes,
                                 _joined(part.column("marks"))[0].view("<i8"), decoder.value)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("start"), part.column("n_tokens"),
                 _cells(ids.astype("<u4").view(np.uint8), sizes * 4)], ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(_IDS).parquet(f"{path}/ids")
    # One row per file that the writer made.
    files = stored.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    bases = files.select(F.col("file").alias("of"), (F.sum("held").over(Window.orderBy("file")) - F.col("held")).alias("base"))
    placed = stored.join(F.broadcast(bases), F.col("file") == F.col("of")).select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "data", "marks")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token ids, reads it back, and gives position, length and checksum of each document."""
    path = job_path(spark, "llm", f"token-ids-{new_run_id()}")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_ids(read_table(spark, root, "documents"), path, tokenizer, end_id=2)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
