"""Test questions in collected web texts, word for word or slightly changed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.session import ship_package

WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
#: A question counts as leaked if at most one word in so many differs.
WORDS_PER_EDIT = 5

Question = tuple[int, tuple[str, ...]]


def best_run(question: tuple[str, ...], words: list[str]) -> tuple[int, int, int]:
    """The fewest words to replace, drop or add that turn the question into a run of ``words``, and where that run is."""
    row = np.arange(len(words) + 1)  # where the run of each entry starts
    cost, start = np.zeros(len(words) + 1, int), row.copy()
    at = np.array(words, object)
    for k, word in enumerate(question, start=1):
        above = cost[1:] + 1
        beside = cost[:-1] + (at != word)
        new = np.concatenate(([k], np.minimum(above, beside)))
        begin = np.concatenate(([0], np.where(beside <= above, start[:-1], start[1:])))
        # Words added in the text: the least of all entries to the left, one more for each step.
        reach = new - row
        least = np.minimum.accumulate(reach)
        origin = np.maximum.accumulate(np.where(reach == least, row, 0))
        cost, start = least + row, begin[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class Questions:
    """Finds questions by their pieces: of one more piece than edits allowed, one is always left whole."""

    def __init__(self, questions: list[Question]):
        self.words = {number: words for number, words in questions if words}
        self.pieces: dict[str, dict[int, dict[tuple[str, ...], list[tuple[int, int]]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
        for number, words in self.words.items():
            cuts = [len(words) * k // (self.edits(words) + 1) for k in range(self.edits(words) + 2)]
            for a, b in zip(cuts, cuts[1:]):
                self.pieces[words[a]][b - a][words[a:b]].append((number, a))

    @staticmethod
    def edits(words: tuple[str, ...]) -> int:
        return len(words) // WORDS_PER_EDIT

    def find(self, text: str) -> Iterator[tuple[int, float, str]]:
        """Number, similarity and passage of every question that the text holds."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        near: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for at, word in enumerate(words):
            for size, known in self.pieces.get(word, {}).items():
                for number, offset in known.get(tuple(words[at:at + size]), ()):
                    more = self.edits(self.words[number])
                    near[number].add((max(0, at - offset - more), at - offset + len(self.words[number]) + more))
        for number, windows in near.items():
            question, best = self.words[number], None
            for a, b in sorted(windows):
                cost, first, end = best_run(question, words[a:b])
                if best is None or cost < best[0]:
                    best = cost, a + first, a + end
                if cost == 0:
                    break
            if best[0] <= self.edits(question):
                yield number, 1 - best[0] / len(question), text[spans[best[1]][0]:spans[best[2] - 1][1]]


def find_questions(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """``text_id``, ``question_id``, ``similarity`` and ``passage`` of every question found in ``texts``.

    ``questions`` is a test kept for evaluation: it is small and goes to every task.
    """
    ship_package(texts.sparkSession)
    known = Questions([(r["question_id"], tuple(w.lower() for w in WORD.findall(r["text"] or ""))) for r in questions.collect()])
    shared = texts.sparkSession.sparkContext.broadcast([(k, w) for k, w in known.words.items()])

    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Questions(shared.value)
        for part in rows:
            found = [(text_id, *hit) for text_id, text in zip(*(c.to_pylist() for c in part.columns)) for hit in finder.find(text)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.float64(), pa.string()))], ["text_id", "question_id", "similarity", "passage"])

    return texts.where("text IS NOT NULL").select("text_id", "text").mapInArrow(
        search, "text_id long, question_id long, similarity double, passage string")


def benchmark_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Every test question that a web text holds with at most a fifth of its words changed; repeated rows count once."""
    texts, questions = (spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in ("web_texts", "test_questions"))
    return find_questions(texts, questions).distinct()
