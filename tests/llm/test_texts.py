"""Training-data operators against brute force, on small rows made up for the tests."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicspark.llm import classifier, decontaminate, huffman, lines, mixing, pages, rules, simhash, tokens, windows
from civicspark.llm.hashing import text_bytes

SCHEMA = "doc_id long, text string, source string, version int, digest string, of long"
WORDS = [f"w{i}" for i in range(40)]


def _texts():
    rng = random.Random(4)
    shared = " ".join(rng.choices(WORDS, k=30))
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(5, 60))) for _ in range(20)]
    texts += [f"{texts[0]}", f"{texts[1]} {shared}", f"x {shared} y\nMenu ", f"{shared}", "menu\nmenu", "\tMENU\nñandú é", "", " \n ",
              None, "a " * 3000, texts[2] * 20]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Ids in no order, clashing columns, and nulls in every column but the id."""
    rows = [(i * 7 % 31, t, ["a", "b", None][i % 3], 1, None, i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def by_id(docs):
    return {r.doc_id: (r.text or "") for r in docs.collect()}


def test_lines_of_many_documents_go(docs, by_id):
    found = Counter(k for t in by_id.values() for k in {x.strip(" \t\r").lower() for x in t.split("\n")} if k)
    for row in lines.drop_common_lines(docs, min_docs=3).collect():
        kept = [x for x in by_id[row.doc_id].split("\n") if found[x.strip(" \t\r").lower()] < 3]
        assert row.text == "\n".join(kept) and row.n_dropped == row.n_lines - len(kept)
    assert found["menu"] == 3


@pytest.mark.parametrize("split, operator, size", [
    (lambda t: t.encode().split(), lambda d: windows.drop_repeated_windows(d), 13),
    ])
def test_windows_of_earlier_documents_go(docs, by_id, split, operator, size):
    first, removed = {}, {}
    for doc_id in sorted(by_id):
        parts = split(by_id[doc_id])
        runs = [tuple(parts[k:k + size]) for k in range(len(parts) - size + 1)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, doc_id) < doc_id for j in range(size)}
        removed[doc_id] = len(gone)
        for run in runs:
            first.setdefault(run, doc_id)
    assert {r.doc_id: r.n_removed for r in operator(docs).collect()} == removed
    assert sum(removed.values()) > 100


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    rng = np.random.default_rng(6)
    base = rng.integers(-2 ** 62, 2 ** 62, 30)
    # One crowded neighbourhood, as a heavily edited text leaves it, and chains of close pairs.
    crowd = [int(base[0]) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (120, 2))]
    values = sorted({*map(int, base), *crowd, *(int(b) ^ 3 for b in base[:9]), *(int(b) ^ 15 for b in base[:5])})
    edges = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in simhash.connected(edges).collect()}
    group = {v: v for v in values}
    for a, b in itertools.combinations(values, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            old, new = group[a], group[b]
            group.update({v: new for v, g in group.items() if g == old})
    ours = {v: roots.get(v, v) for v in values}
    assert len({(ours[v], group[v]) for v in values}) == len(set(ours.values())) == len(set(group.values()))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(1, 400), "big" if i % 3 else f"s{i % 5}", 1, None, 1) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    taken = mixing.mix_sources(docs, group_rows=64).toPandas()
    again = mixing.mix_sources(docs.repartition(7), group_rows=64).toPandas()
    sums = taken.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 0.01 * sums["target"] + 1).all()
    assert sums["target"].sum() == pytest.approx(1.5 * taken["size"].sum()) and (taken["taken"] <= 2 * taken["size"]).all()
    assert dict(zip(taken["doc_id"], taken["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_codes_are_short_and_streams_come_back():
    rng = np.random.default_rng(1)
    counts = np.sort(rng.zipf(1.3, 3000))[::-1].astype(np.int64)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LIMIT and np.sum(0.5 ** lengths) <= 1
    code = huffman.Code.of(np.arange(3000) * 3, lengths)
    sizes = np.array([0, 1, 700, 256, 0, 5000])
    ids = rng.choice(code.symbols, sizes.sum())
    data, run_bytes, marks, _ = huffman.pack(ids, sizes, code.encoder())
    assert (huffman.unpack(data, np.cumsum(run_bytes) - run_bytes, sizes, marks, code.decoder()) == ids).all()


def test_token_table_holds_what_the_tokenizer_gives(spark, docs, by_id, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_ids(docs, str(tmp_path / "ids"), path, end_id=2)
    start, plain = 0, Tokenizer.from_file(path)
    for row in sorted(tokens.read_ids(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.doc_id):
        expected = np.array([*plain.encode(by_id[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert row.start == start and zlib.crc32(row.ids) == zlib.crc32(expected.tobytes())
        start += len(expected)


def test_texts_with_added_tokens_are_encoded_whole():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    added = [x.content for x in plain.get_added_tokens_decoder().values()]
    texts = [text for x in added for text in (f"end {x} next", f"end {x}", x, f"{x.upper()}x", f"A{x}b {x.upper()}, c.", f"{x} " * 50)]
    texts = ["Before, it's plain.", *texts, "end next", "", *texts]
    ids, sizes = tokens.WordTokenizer(path, 2)([x.encode() for x in texts])
    expected = [[*plain.encode(x, add_special_tokens=False).ids, 2] for x in texts]
    assert sizes.tolist() == list(map(len, expected)) and ids.tolist() == list(itertools.chain(*expected))


def test_rules_measure_whole_texts(spark, docs, by_id):
    for row in rules.measures(docs).collect():
        text, words = by_id[row.doc_id], by_id[row.doc_id].split()
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        filled = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(inside), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (sum(text.count(x) for x in rules.SYMBOLS), len(filled) - len(set(filled)))


def test_one_vote_rejects_only_if_its_rule_agrees_with_others(spark):
    rng = random.Random(2)

    def text(k):
        words = ["".join(rng.choices("abcdefgh", k=20 if k % 10 == 1 else 5)) for _ in range(60)]
        if k % 10 == 0:  # symbols and marks vote against
            words = [f"{w}#$" for w in words]
        if k == 5:  # only the symbols do
            words[:20] = [f"{w}#" for w in words[:20]]
        return " ".join(words)
    judged = rules.judge(spark.createDataFrame([(k, text(k), "s", 1, None, 1) for k in range(200)], SCHEMA)).collect()
    assert {r.doc_id for r in judged if r.votes_word_length == -1} == set(range(1, 200, 10))
    assert [r.votes_marks for r in judged if r.doc_id == 5] == [0]
    assert {r.doc_id for r in judged if r.quality < 0.5} == {5, *range(0, 200, 10)}


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(3)
    rows = [(i, " ".join("".join(rng.choices("aeiourstln" if i % 2 else "xqzwkvjbpf", k=5)) for _ in range(40)), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = classifier.score(table.where("doc_id >= 200"), table.where("doc_id < 200")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored]) > 0.95


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["a", "", "to be", "x y z", "b", "é", "one more text", "c"]

    def found(cells):
        data, ends = text_bytes(pa.array(cells))
        kinds = list(classifier.features(data, ends))
        return [[rows[starts[k]:stops[k]].tolist() for rows, starts, stops in kinds] for k in range(len(cells))]
    assert found(texts) == [found([x])[0] for x in texts]


def test_leaks_are_found_with_a_fifth_of_the_words_changed(spark):
    rng = random.Random(5)
    items = [(k, " ".join(f"b{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(16, 60)))) for k in range(40)]
    rows = []
    for k, text in items:
        words = text.split()
        for at in rng.sample(range(len(words)), len(words) // 5):
            words[at] = "changed"
        rows += [(k, " ".join(rng.choices(WORDS, k=50) + words + rng.choices(WORDS, k=50))), (100 + k, " ".join(rng.choices(WORDS, k=90)))]
    table = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    known = spark.createDataFrame([*items, (98, ""), (99, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_leaks(table, known).collect()}
    assert found <= {(k, k) for k in range(40)} and len(found) >= 39
    assert decontaminate.benchmark_leaks(table, known.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<body><header><h1>Site</h1></header><div class=post><h2>Title</h2><p>A long paragraph about &amp; with many words in it.
      <div class="ad">Buy it now, the very best of all things in the whole wide world</div><p>Short.</div>
      <div id="comments"><p>I liked this long text very much and I will read it again soon.</p></div><footer>(c)</footer>"""
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p <a href='")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert found[1] == "Title\nA long paragraph about & with many words in it.\nShort." and found[2] == found[3] == ""


@pytest.mark.parametrize("above", [
    "<datalist><option value=a><option value=b></datalist>", "<svg class=icon />", "<svg class=icon>", "<option>Hidden",
    "<nav><button>Hidden</nav>", "<iframe src=x />", "<svg><title>Hidden</title><path d=x /></svg>", "<button><div>Hidden</div></button>"])
@pytest.mark.parametrize("below", ["", "<svg></svg><select><option>Hidden</option></select><button>Hidden</button><iframe></iframe>"])
def test_text_below_an_element_without_end_tag_stays(above, below):
    assert pages.main_text(f"<body>{above}<article><p>Text of the article.</p></article>{below}") == "Text of the article."


@pytest.mark.parametrize("page", [
    '<body class="post has-sidebar">{}', '<div class="layout-with-sidebar"><article>{}</article></div>', '<div class="search-page">{}</div>',
    '<div class="search-page"><main>{}</main></div>', '<form id=page>{}</form>', '<article class="post tag-social">{}</article>',
    '<div class=widget><article>{}</article></div><div class=related><p>' + "Other news. " * 60 + "</p></div>"])
def test_names_around_the_content_do_not_hide_it(page):
    text = "A paragraph of the article that says a little more than its heading. " * 3
    around = '<nav><a href="/">Home</a></nav><div class=sidebar><p>Read our other news.</p></div>'
    comments = f"<div id=comments><p>I liked it.</p><p>{text}</p></div><div class=related><article><a href=/b>Another one</a></article></div>"
    found = pages.main_text(around + page.format(f"<h1>Title</h1><p>{text}</p><p>Short.</p><p>{text}</p>") + comments)
    assert found == f"Title\n{text.strip()}\nShort.\n{text.strip()}"


def test_a_long_text_between_others_outweighs_its_name():
    text = "A paragraph of the article that says a little more than its heading. " * 5
    assert pages.main_text(f"<article><p>{text}</p><div class=promotion>{text}</div><p>{text}</p></article>").count("\n") == 2


@pytest.mark.parametrize("page", ["<body><p>{}</p></body>", "{}", "<nav><a href=/>Home</a></nav><p>{}</p><footer>Imprint</footer>", "<h1>{}</h1>"])
def test_short_articles_stay(page):
    assert pages.main_text(page.format("The museum is closed today.")) == "The museum is closed today."


def test_content_is_known_by_its_text_where_no_element_tells(spark):
    rng = random.Random(9)

    def page(k, plain=False):
        prose = [" ".join(rng.choices(WORDS, k=rng.randrange(20, 90))) + "." for _ in range(6)]
        links = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in rng.choices(WORDS, k=8))
        outer, inner = ("div", "div") if plain else ("nav", "article")
        text = f"<{outer}><ul>{links}</ul></{outer}><{inner}>{''.join(f'<p>{p}</p>' for p in prose)}</{inner}><{outer}><ul>{links}</ul></{outer}>"
        return (k, "u", text), "\n".join(prose)
    made = [page(k, plain=k >= 40) for k in range(60)]
    table = spark.createDataFrame([row for row, _ in made], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pages.extract_text(table).collect()}
    assert found == {row[0]: text for row, text in made}


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randrange(1, 8)
        leaning = [rng.randrange(-9, 10) for _ in range(n)]
        edges = {(a, b): rng.randrange(1, 7) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5}

        def cost(labels):
            return -sum(x for x, on in zip(leaning, labels) if on) + sum(w for (a, b), w in edges.items() if labels[a] != labels[b])
        assert cost(pages.cut(leaning, edges)) == min(map(cost, itertools.product((0, 1), repeat=n)))


def test_only_hashes_of_several_texts_pass(spark):
    from civicspark.llm import repeats
    from civicspark.llm.hashing import mixed

    # Made-up texts that stand for numbers; 7 is in two of them, 5 twice in one.
    docs = spark.createDataFrame([(1, "7 1 2"), (2, "5 5 3"), (3, "4 7 6")], "of long, text string").repartition(2)

    def hashes(part):
        cells = [x.split() for x in part.column("text").to_pylist()]
        return (mixed(np.array([int(v) for x in cells for v in x], np.uint64)),
                np.repeat(np.arange(len(cells)), [len(x) for x in cells]))

    bits = repeats._in_several(docs, hashes)
    assert repeats._passes(bits, mixed(np.arange(1, 8, dtype=np.uint64))).tolist() == [False] * 6 + [True]
