"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table, stored, texts
from civicspark.llm.components import connected
from civicspark.session import ship_package

BITS = 64
HASH_SEED = 42
#: For each byte value, its eight bits, lowest first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: bytes, words_in_shingle: int = 3) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - words_in_shingle + 1)
    last = ends[min(words_in_shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts[:n].tolist(), last.tolist())),
                         np.uint64, n)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return sum(1 << int(k) for k in np.flatnonzero(2 * ones > n))


def fingerprints(docs: DataFrame, words_in_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, the 64 bits as a signed long."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            values = [fingerprint(x.as_buffer().to_pybytes(), words_in_shingle) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    ship_package(docs.sparkSession)
    return texts(docs).mapInArrow(batches, "doc_id long, fingerprint long")


def _agreeing(blocks: int, max_bits: int) -> list[int]:
    """Masks of the block sets of which close fingerprints share at least one."""
    width = BITS // blocks
    edges = [(i * width, BITS if i == blocks - 1 else (i + 1) * width) for i in range(blocks)]
    return [sum((1 << hi) - (1 << lo) for lo, hi in chosen) for chosen in combinations(edges, blocks - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, max_bits: int = 2, blocks: int = 4, small_bucket: int = 16) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``max_bits`` flipped bits touch as many blocks at most, so a close pair
    agrees on the rest: each fingerprint is filed once under every such set of
    blocks.  In a bucket of up to ``small_bucket`` members all pairs are
    compared.  A larger one would give too many pairs, so there the members are
    filed again under every value one flip away outside the shared blocks: two
    fingerprints at two bits or fewer meet in such a value, and all that meet
    there are joined to one of them, after the same check of their distance.
    """
    if max_bits > 2:
        raise ValueError("crowded buckets are searched exactly up to two differing bits")
    masks = _agreeing(blocks, max_bits)
    unique = prints.select("fingerprint").distinct()
    filed = unique.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("shared"))
        for k, m in enumerate(masks)])).alias("bucket")).select("fingerprint", "bucket.*")
    crowds = stored(filed.groupBy("blocks", "shared").count().where("count > 1"), "buckets")
    members = stored(filed.join(crowds, ["blocks", "shared"]), "bucket-members")

    def distance(x: Column, y: Column) -> Column:
        return F.bit_count(x.bitwiseXOR(y))

    listed = (members.where(F.col("count") <= small_bucket)
              .groupBy("blocks", "shared").agg(F.collect_list("fingerprint").alias("all")))
    pairs = listed.select(F.explode(F.flatten(F.transform("all", lambda x: F.transform(
        F.filter("all", lambda y: (y > x) & (distance(x, y) <= max_bits)),
        lambda y: F.struct(x.alias("a"), y.alias("b")))))).alias("pair")).select("pair.*")
    flips = F.element_at(F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << k)) for k in range(BITS) if not m >> k & 1]) for m in masks]),
        F.col("blocks") + 1)
    near = (members.where(F.col("count") > small_bucket)
            .select("fingerprint", "blocks", F.explode(flips).alias("flip"))
            .select("fingerprint", "blocks", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meets")))
    stars = stored(near.groupBy("blocks", "meets").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("other"))
                   .where("b <> other").drop("other"), "bucket-stars")
    starred = (near.join(stars, ["blocks", "meets"]).where((F.col("fingerprint") != F.col("b")) & (
        distance(F.col("fingerprint"), F.col("b")) <= max_bits)).select(F.col("fingerprint").alias("a"), "b"))
    return pairs.unionByName(starred).distinct()


def near_duplicates(docs: DataFrame, words_in_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the smallest id that links reach.  Texts with
    equal fingerprints are one node of the search, so exact copies cost nothing
    beyond their count.  Texts without a word all have fingerprint zero and
    link like any others.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, words_in_shingle), "fingerprints")
    roots = connected(close_pairs(prints, max_bits))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = stored(firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    owners = stored(rooted.join(least, "root").select(F.col("fingerprint").alias("of"), "component_id"), "owners")
    return prints.join(owners, F.col("fingerprint") == F.col("of")).select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
