import random

import numpy as np
import pytest
from by_hand import similar_groups

from aerostar.llm.components import connected_components
from aerostar.llm.near_duplicates import (
    drop_near_duplicates,
    fewest_matches,
    group_near_duplicates,
    shared_prefixes,
)


def by_hand(documents, size=2):
    return {key: (n, group, group == key) for key, (n, group) in similar_groups(documents, size, 80).items()}


@pytest.fixture
def documents():
    random.seed(8)
    draw = lambda n: [random.choice("bcdfgl") + random.choice("aeiou") + random.choice("mnrst") for _ in range(n)]
    texts = [None, "", " ", "one", "ONE", "two", "Two  words", "two\nwords", "É a", "é a"]
    for _ in range(40):
        base = draw(random.randint(5, 120))
        for _ in range(random.choice([1, 1, 2, 8])):
            copy = list(base)
            for _ in range(random.randint(0, len(base) // 14)):
                copy[random.randrange(len(copy))] = draw(1)[0]
            texts.append(" ".join(copy))
    keys = random.sample(range(1000), len(texts))
    return list(zip(keys, texts))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_found_by_hand(table, documents, size):
    rows = group_near_duplicates(table(documents), shingle_words=size).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert len(rows) == len(documents)
    assert found == by_hand(documents, size)


def test_one_document_of_each_group_stays(spark, table, documents):
    kept = drop_near_duplicates(spark, table(documents), "")
    assert kept.columns == ["doc_id", "text", "n_words", "key"]
    assert {r.doc_id for r in kept.collect()} == {key for key, row in by_hand(documents, 5).items() if row[2]}


def test_one_row_stays_whatever_its_key(spark, table):
    rows = [(None, "stands only once"), (None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "d e"), (7, "f g"), (None, "h"), (None, "h")]
    kept = drop_near_duplicates(spark, table(rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == [
        ("5", "a b c"), ("7", "d e"), ("7", "f g"), ("None", "h"), ("None", "stands only once")]


def test_columns_of_any_name_stay(spark, table):
    rows = table([(1, "a b c"), (2, "a b c"), (3, None)]).withColumnsRenamed({"n_words": "row", "key": "document"})
    kept = drop_near_duplicates(spark, rows, "")
    assert kept.columns == ["doc_id", "text", "row", "document"]
    assert sorted(kept.collect()) == [(1, "a b c", "x", None), (3, None, "x", None)]


def test_pages_of_one_template_do_not_meet():
    rng = np.random.default_rng(4)
    pages = np.tile(rng.integers(0, 1 << 63, 24, dtype=np.uint64), (3000, 1))
    # A quarter of each page is its own, but for two pages that differ in one shingle.
    pages[:, :6] = rng.integers(0, 1 << 63, (3000, 6), dtype=np.uint64)
    pages[7] = pages[2900]
    pages[7, 3] = 5
    met = {frozenset((one, int(x))) for one, others in shared_prefixes(pages.ravel(), np.arange(3001) * 24) for x in np.concatenate(others)}
    assert met == {frozenset((7, 2900))}


def test_rows_without_a_key_and_no_rows(table):
    rows = group_near_duplicates(table([(None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "a b c")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("5", "5", True), ("5", "5", True), ("7", "5", False), ("None", "5", False)]
    assert group_near_duplicates(table([])).count() == 0


def test_pairs_are_given_up_only_when_hopeless():
    rng = np.random.default_rng(1)
    for hashes in (32, 64, 192):
        needed = fewest_matches(hashes, 80, 1e-5)
        assert (rng.binomial(hashes, 0.8, 200_000) < needed).mean() < 1e-3
        assert needed > 0.4 * hashes


def test_components(spark):
    rng = np.random.default_rng(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 400)]
    links = chain + star + [(3, 3), (500, 501), (501, 500)] + [(int(a), int(b)) for a, b in rng.integers(600, 700, (60, 2))]
    root = {x: x for link in links for x in link}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x != r}
