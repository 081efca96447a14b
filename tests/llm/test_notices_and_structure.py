"""License notices, manifests and conversation repair against plain versions, on small rows made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from civicspark.llm import licenses, manifest, turns

WORDS = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---------------------------------------------------------------- license notices

def test_every_place_of_a_notice_is_found(spark):
    rng = random.Random(1)
    parts = ["Under the MIT License", "apache license, version 2.0", "CC BY-NC", "under", "the", "mit", "license", "by", "é", "-", "2"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(60)] + [None, "", "cc by nc" * 3, "x" * 100_000 + " CC-BY-NC." * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit("clash"))
    for row in licenses.find_notices(docs).collect():
        words = re.findall(WORDS, (texts[row.doc_id] or "").translate({k: k + 32 for k in range(65, 91)}))
        expected = [(k, phrase) for k in range(len(words)) for phrase in licenses.COUNTED if words[k:k + len(phrase.split())] == phrase.split()]
        assert row.n_words == len(words)
        assert [(s.first_word, s.notice) for s in row.spans if not s.edits and s.notice in licenses.COUNTED] == expected
    assert licenses.find_notices(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, label, edits", [
    ("Released under the MIT Licence.", "mit", 1), ("GNU General Publik License version 3", "gpl-3", 1), ("the Apache Licens, Version 2.0", "apache-2", 1),
    ("Apache License, Version 1", None, None), ("under the bit license", None, None), ("cc by nd", None, None), ("under the old license", None, None)])
def test_misspelt_notices_count_but_other_licenses_do_not(text, label, edits):
    _, spans = licenses.notices_in(text.encode(), licenses.NOTICES)
    assert [(s["label"], s["edits"]) for s in spans] == ([(label, edits)] if label else [])


def test_one_piece_survives_any_allowed_edits():
    rng = random.Random(2)
    notice = licenses.Notice("x", "redistribution and use in source and binary forms")
    for _ in range(300):
        text = list(notice.words)
        for _ in range(notice.edits):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["q", "", "zz"[:1]])
        found = licenses.places(f" before {' '.join(''.join(text).split())} after ", notice)
        assert len(found) == 1 and found[0][2] <= notice.edits


# ---------------------------------------------------------------- manifest

def _tree(nodes):
    """The last node, and per leaf the siblings on the way there."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                beside = "".join(nodes[i] for i in run if i < j), "".join(nodes[i] for i in run if i > j)
                for leaf in members[j]:
                    paths[leaf].append(beside)
        nodes, members = [_sha("".join(nodes[j] for j in run)) for run in runs], [sum((members[j] for j in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("climb", [1, 6])
def test_manifest_equals_a_tree_built_in_one_go(spark, monkeypatch, climb):
    monkeypatch.setattr(manifest, "CLIMB", climb)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** climb)
    rows = [(k, source, f"text {k}") for k, source in enumerate(["big"] * 30 + ["é", None, None, "", "z", "z", "z"])] + [(None, "z", None), (3, "big", "text 3")]
    table = spark.createDataFrame(rows, "id long, source string, text string").repartition(5).withColumn("top", F.lit(1))
    digest = manifest.row_digest(F.col("id"), F.col("text"))
    got = manifest.manifest(table.withColumn("leaf", digest), "source", "id", "leaf").withColumn("folded", manifest.folded(F.col("leaf"), F.col("path")))

    def leaf(row):
        return _sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[2])))
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == s) for s in sources}
    tops = {s: _tree([x[2] for x in trees[s]]) for s in sources}
    root, above = _tree([tops[s][0] for s in sources])
    expected = sorted((leaf, tops[s][0], root, [*path, *above[k]], root)
                      for k, s in enumerate(sources) for (_, _, leaf), path in zip(trees[s], tops[s][1]))
    assert sorted((r.leaf, r.subroot, r.root, [tuple(x) for x in r.path], r.folded) for r in got.collect()) == expected


def test_a_changed_row_does_not_fold_to_the_root(spark):
    table = spark.range(10).select("id", F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    proven = manifest.manifest(table, "source", "id", "leaf")
    other = F.when(F.col("id") == 4, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    assert [r.id for r in proven.where(manifest.folded(other, F.col("path")) != F.col("root")).collect()] == [4]
    assert manifest.manifest(table.limit(0), "source", "id", "leaf").count() == 0


# ---------------------------------------------------------------- conversations

def _cheapest(rows):
    """Cost, initials and lines of the best repair of (role, text, fault) rows, by trying all in the order of their cost."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", 0, role[0], f"{role}:") for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append((4, "D", 1, "", None))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                steps += [(more, "K", 1, role[:1] or "-", f"{role}:{text}"), *((3 + more, "R", 1, x[0], f"{x}:{text}") for x in ("user", "assistant"))]
        for price, edit, move, initial, line in steps:
            if re.fullmatch("s?(ua)*u?", roles + initial):
                heapq.heappush(queue, (cost + price, audit + edit, at + move, roles + initial, lines + (() if line is None else (line,))))


@pytest.mark.parametrize("bits", [1, 11])
def test_repairs_are_the_cheapest_ones(spark, monkeypatch, bits):
    monkeypatch.setattr(turns, "BLOCK_BITS", bits)
    rng = random.Random(7)
    rows = [(c, rng.choice([None, *range(30)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "cut", " \n", "", None, *(f"Made up {k}." for k in range(20))])) for c in [*range(40), None] for _ in range(rng.randrange(1, 14))]
    rows += [(99, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(200)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3).withColumn("edits", F.lit(0))
    found = {r.conv_id: r for r in turns.repair(table, table.select("conv_id").union(spark.createDataFrame([(1000,)], "conv_id long"))).collect()}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.md5((r[3] or "").encode()).digest())
    for conv_id, own in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), key=lambda r: r[0]):
        seen, judged, numbers = set(), [], []
        for _, turn, role, text in sorted(own, key=key):
            role, text = role or "", text or ""
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "fine" if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
            numbers += [turn] if turn is not None else []
        cost, audit, lines = _cheapest(judged)
        row = found.pop(conv_id)
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, _sha(lines))
        assert (row.blank, row.duplicate, row.truncated) == tuple(sum(x[2] == f for x in judged) for f in turns.FAULTS[1:])
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert [tuple(r) for r in found.values()] == [(1000, 0, 0, 0, 0, 0, 0, "", _sha(""))]
    assert turns.repair(table.limit(0)).count() == 0


def test_strings_that_share_their_beginning_compare_like_text():
    rng, edits = random.Random(3), turns.Edits()
    nodes = {"": 0}
    for _ in range(2000):
        text = rng.choice(list(nodes))
        initial = rng.choice("DIKR")
        nodes[text + initial] = edits.add(nodes[text], initial)
    assert len(set(nodes.values())) == len(nodes)
    for a, b in zip(rng.choices(list(nodes), k=3000), rng.choices(list(nodes), k=3000)):
        assert edits.text(nodes[a]) == a and (a == b or edits.less(nodes[a], nodes[b]) == (a < b))
