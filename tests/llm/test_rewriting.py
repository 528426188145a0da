"""Fill-in-the-middle rewriting, shards and spelling variants against plain versions."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.llm import fill_in_middle as fim
from linewise.llm import sharding, spelling

TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
# Made-up texts: empty and missing ones, white space at both ends, wide characters, markers and a long text.
TEXTS = ["", None, " ", "a", " a ", "one two  three\n", "é 😀 x \x0b y.", "has <M> in it", "\t\n", "Hi. You? No!\nEnd", "w " * 70_000,
         "<", "<P", "S> <P", *[" ".join("xyz"[:i % 3 + 1] * (i % 5) for i in range(n)) + " " * (n % 3) for n in range(60)]]


def documents(spark, texts=TEXTS):
    # Columns named like the results, to show that they stay apart.
    return spark.createDataFrame([(None if i == 3 else i, t, f"s{i}", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, form string, shard int")


def test_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 6, 1000).astype(np.uint8)
    matrix = fim.WaveletMatrix.of(symbols, 3)
    ends = np.array([0, 1, 63, 64, 65, 500, 1000])
    for c in range(6):
        assert matrix.rank(c, ends).tolist() == [int((symbols[:e] == c).sum()) for e in ends]


@pytest.mark.parametrize("units, pattern", [("words", TOKEN), ("lines", r"[^\n]*\n|[^\n]+"), ("sentences", None)])
def test_every_boundary_is_found(units, pattern):
    texts = [t or "" for t in TEXTS if t is None or len(t) < 1000]
    found = fim.Boundaries([t.encode() for t in texts], units)
    for k in range(5):
        ends = found.after(np.minimum(k, found.count))
        for text, n, end in zip(texts, found.count, ends):
            parts = re.findall(pattern, text) if pattern else re.findall(r"(?s).*?\S*[.!?](?=\s)|.+", text)
            assert n == len(parts) and text.encode()[:end].decode() == "".join(parts[:k])


def test_rewritten_texts_hold_their_parts_in_order(spark):
    rows = fim.fill_in_middle(documents(spark).repartition(3), rate=80).collect()
    assert len(rows) == len(TEXTS)
    forms = collections.Counter(r.form for r in rows)
    assert all(forms[f] > 5 for f in ("psm", "spm", "plain"))
    for r in rows:
        text = TEXTS[r.document.shard] or ""
        tokens = re.findall(TOKEN, text)
        key = "" if r.document.doc_id is None else r.document.doc_id
        h = [int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80 else "spm" if h[3] % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.form, r.document.text, r.n) == (form, want, len(tokens))
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
        assert r.document.form == f"s{r.document.shard}"


def test_texts_are_restored(spark):
    rewritten = fim.fill_in_middle(documents(spark), units="lines", rate=100, suffix_first=50)
    restored = rewritten.select("document.shard", fim.original_text(F.col("document.text"), F.col("form")).alias("text")).collect()
    assert {r.shard: r.text for r in restored} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert fim.fill_in_middle(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(documents(spark), units="pages")


def test_shards_hold_every_record_once_in_equal_numbers(spark, scratch):
    # A third of the rows are copies of one text, and some rows have no id.
    texts = TEXTS + ["copy"] * 40 + [f"text {i}" for i in range(30)]
    source = documents(spark, texts).union(spark.createDataFrame([(None, "lost", None, 900), (None, None, None, 901)], "a long, b string, c string, d int"))
    rows = {}
    for run, parts in enumerate((1, 7)):
        path = f"{scratch}/shards-{run}"
        sharding.write_shards(source.repartition(parts), path, shards=4, bucket_bytes=1500)
        rows[run] = sharding.read_shards(spark, path, source.schema).collect()
    places = {(r.shard, r.slot): r.document for r in rows[0]}
    assert places == {(r.shard, r.slot): r.document for r in rows[1]}
    assert sorted(r.document.shard for r in rows[0]) == sorted([*range(len(texts)), 900, 901])
    sizes = collections.Counter(r.shard for r in rows[0])
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(slot for s, slot in places if s == shard) == list(range(n)) for shard, n in sizes.items())


def test_shuffle_spreads_neighbours_and_follows_the_seed(spark):
    source = documents(spark, [f"text {i}" for i in range(2000)])

    def order(seed):
        return [r.id for r in sharding.shuffled(source, 8, seed, 20_000).select("shard", "slot", F.col("document.shard").alias("id"))
                .orderBy("shard", "slot").collect()]
    first = np.array(order(1))
    assert sorted(first) == list(range(2000)) and order(1) == list(first) != order(2)
    # Ranks of a random order are uncorrelated with the old ones; the bound is five standard deviations.
    assert abs(np.corrcoef(first, np.arange(2000))[0, 1]) < 0.11
    assert sharding.shuffled(documents(spark, [])).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(n):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(n)}
    return {w: draw.choice([2, 3, 25, 400, 5000]) for w in words | {"x" * 70, "x" * 69, "x" * 68 + "y", "😀a", "😀"}}


@pytest.mark.parametrize("piece_blocks", [1 << 20, 17])
def test_near_words_equal_brute_force(spark, piece_blocks):
    words = made_up_words(400)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    pairs = [frozenset((r.word, r.near)) for r in spelling.near_words(table, piece_blocks).collect()]
    expected = {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_variants_lead_to_their_root(spark):
    words = made_up_words(300)
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([*words.items(), (None, 9)], "word string, n long")).collect()}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if words[f] >= 10 * words[w]}
    assert set(got) == set(words) and any(form.get(form[w]) for w in form)
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(1, "Ärger1ÄRGER x_Àb"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(texts).collect()] == ["Ärger", "Ärger", "x", "Àb"]
    assert spelling.spelling_variants(spelling.vocabulary(spelling.letter_runs(texts))).count() == 0
