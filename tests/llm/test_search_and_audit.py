"""Filter audit, spelling variants and vector search against brute force, on rows made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from eventide.llm import filter_audit, nearest, spelling


def brute_orders(rows, letters):
    """Every metric of every step, counted document by document."""
    found = {}
    for part in {p for p, *_ in rows}:
        own = [(set(fails), good, toxic) for p, fails, good, toxic in rows if p == part]
        removed_by = dict.fromkeys(letters, 0)
        for order in itertools.permutations(letters):
            for step, letter in enumerate(order):
                before = set(order[:step])
                left = [d for d in own if not d[0] & before]
                out = [d for d in left if letter in d[0]]
                removed_by[letter] += len(out)
                found[part, "".join(order), step + 1] = [
                    len(left) - len(out), len(out), sum(letter in d[0] for d in own) - len(out),
                    sum(d[0] == {letter} for d in own), sum(d[1] for d in out), sum(d[2] for d in out)]
        for (p, order, step), metrics in found.items():
            if p == part:
                metrics.append(removed_by[order[step - 1]])
    return found


def test_filter_orders_equal_a_count_by_document(spark):
    rng = random.Random(4)
    texts = ["", None, "same text", "x" * 50_000, *(f"text {i}" for i in range(6))]
    rows = [(i, rng.choice(texts), rng.choice("pq"), rng.random() < 0.4, rng.random() < 0.3,
             rng.random() < 0.5, rng.random() < 0.2, "mine") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, a boolean, b boolean, good boolean, toxic boolean, n string")
    marked = filter_audit.failed_filters(docs, {"A": F.col("a"), "B": F.col("b")})
    cells = filter_audit.count_cells(marked.join(docs.select("doc_id", "good", "toxic"), "doc_id"), copy_bit=4)
    found = filter_audit.audit_orders(cells, "ABC").collect()
    seen, plain = set(), []
    for _, text, part, a, b, good, toxic, _ in rows:
        copy = (text or "") in seen
        seen.add(text or "")
        plain.append((part, "A" * a + "B" * b + "C" * copy, good, toxic))
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == brute_orders(plain, "ABC")
    assert len(found) == 2 * 6 * 3
    assert filter_audit.audit_orders(cells.limit(0), "ABC").count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


@pytest.fixture(scope="module")
def variants():
    """Words over few letters, so that bigrams repeat and most words have near ones; with ties."""
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(900)}
    words |= {"a" * n for n in range(5, 12)} | {"solitary", "ab" * 3000, "ab" * 3000 + "b"}
    return {w: rng.choice([3, 4, 7, 8, 20, 50, 400]) for w in sorted(words)}


def test_spelling_groups_equal_brute_force(spark, variants):
    near = {w: [v for v in variants if one_edit(w, v)] for w in variants}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-variants[v], v), default=None)
        if best and variants[best] >= 2 * variants[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame(list(variants.items()), "word string, n long")
    found = {tuple(r) for r in spelling.group_variants(words).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), variants.get(form.get(w))) for w, n in variants.items()}
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_pivots_are_the_rarest_pair_that_does_not_overlap():
    rng = random.Random(2)
    for _ in range(300):
        grams = [(at, rng.randrange(9)) for at in sorted(rng.sample(range(12), 5))]
        pairs = [(m + n, a, b) for (a, m), (b, n) in itertools.combinations(grams, 2) if b - a >= 2]
        a, b = spelling.choose_pivots(grams)
        assert b - a >= 2 and dict(grams)[a] + dict(grams)[b] == min(pairs)[0]


def test_words_of_whole_texts(spark):
    rows = [(1, "Été ÉTÉ coffee, Coffee coffee"), (2, None), (3, ""), (4, "coffee's " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("mine"))
    runs = spelling.word_runs(docs)
    assert [r["word"] for r in runs.where("doc_id = 1").collect()] == ["Été", "ÉtÉ", "coffee", "coffee", "coffee"]
    assert [tuple(r) for r in spelling.count_words(runs).collect()] == [("coffee", 30_003)]


def brute_top(vectors, queries, k):
    found = []
    for q, query in queries:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("subtree_rows", [None, 40])
def test_search_equals_brute_force(spark, subtree_rows):
    rng = random.Random(6)
    centers = [[rng.randrange(-900, 900) for _ in range(5)] for _ in range(6)]
    vectors = [(i, [c + rng.randrange(-40, 40) for c in rng.choice(centers)]) for i in range(400)]
    vectors += [(i, centers[0]) for i in range(400, 600)]  # copies, with ties throughout
    vectors += [(600, [0] * 5), (601, []), (602, [7, -3]), (603, [1 << 28] * 5)]
    odd = [(700, None), (701, [1, None, 2, 3, 4]), (None, [1] * 5)]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<long>").withColumn("score", F.lit("mine"))
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] > 600]
    found = nearest.top_k(table, table.where("id % 20 = 0 OR id > 600"), k=10, subtree_rows=subtree_rows, page_rows=8)
    assert sorted(map(tuple, found.collect())) == brute_top(vectors, queries, 10)


def test_search_of_small_and_empty_tables(spark):
    few = spark.createDataFrame([(1, [2]), (2, [3]), (3, [3])], "id long, vector array<long>")
    assert sorted(map(tuple, nearest.top_k(few, few.where("id = 1")).collect())) == [(1, 1, 2, 6), (1, 2, 3, 6)]
    assert nearest.top_k(few.limit(0), few).count() == nearest.top_k(few, few.limit(0)).count() == 0


def test_far_pages_are_not_compared(spark, monkeypatch):
    """Pages that cannot hold a better score are left out by their stored distances."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(0, 20, (64, 4)) + far for far in (0, 5000, 10_000, 15_000)])
    centers, page, distance = nearest.pages_of(vectors, 64)
    heads = len(centers) + 1
    table = pa.table({
        "page": np.r_[np.arange(-1, heads - 1), page], "id": pa.array([None] * heads + list(range(256)), pa.int64()),
        "vector": [*map(list, [vectors[0], *centers, *vectors])],
        "distance": np.r_[0, nearest._distances(centers, vectors[:1])[:, 0], distance]})
    tree, visited = nearest.Subtree(table, 4), []
    visit = tree._visit
    monkeypatch.setattr(tree, "_visit", lambda rows, at, *rest: visited.append(at) or visit(rows, at, *rest))
    hits = tree.search(np.array([-1]), np.full((1, 4), 3), np.array([-(1 << 62)]), 5)
    assert len(centers) == 4 and len(visited) == 1 and min(hits[:, 1]) >= 192
