"""Removes word windows that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table
from civicspark.llm.hashing import BYTE_VALUES, stretches, text_bytes, word_spans
from civicspark.llm.repeats import covered, without_repeats


def word_hashes(cells: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and where each text's words end."""
    data, ends = text_bytes(cells)
    starts, stops, words = word_spans(data, ends)
    return stretches(BYTE_VALUES[data], starts, stops), words


def drop_repeated_windows(docs: DataFrame, window: int = 13, gram: int = 5) -> DataFrame:
    """Texts without the words covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` and ``n_removed``.  Windows are judged on the given texts, not
    on what is left of them, and overlapping ones merge into one removal.
    Texts shorter than a window, empty and null ones lose nothing.  Rows with
    equal ids don't count as earlier to each other; a null id comes before all
    others.  Windows are compared by 64-bit hashes.  An empty table gives no rows.
    """
    def cut(text: bytes, ranges: pa.Scalar) -> tuple[str, int, int]:
        words = text.split()
        if not ranges.is_valid:
            return b" ".join(words).decode(), len(words), 0
        gone = covered(ranges, len(words))
        return b" ".join(w for w, x in zip(words, gone.tolist()) if not x).decode(), len(words), int(gone.sum())

    return without_repeats(docs, word_hashes, window, gram, cut, "text string, n_words long, n_removed long")


def repeated_window_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as repeated, and the digest of the kept ones."""
    kept = drop_repeated_windows(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
