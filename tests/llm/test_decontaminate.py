import random
import re

import numpy as np
import pytest

from aerostar.llm.decontaminate import drop_benchmark_text, find_benchmark_text
from aerostar.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def by_hand(documents, items, window):
    rows = {}
    for key, text in documents:
        words, hit, found = split(text), set(), set()
        for item, phrase in items:
            own = split(phrase)
            size = min(window, len(own))
            for i in range(len(own) - size + 1) if own else ():
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == own[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(item)
        named = sorted(str(x) for x in found if x is not None)
        rows[key] = (len(words), len(hit), named, len(hit) > 0 and 20 * len(hit) >= len(words))
    return rows


@pytest.fixture
def sample():
    random.seed(11)
    draw = lambda n: " ".join(random.choice(["red", "Blue", "é1", "x", "tea", "sun", "SEA"]) for _ in range(n))
    items = [(i, draw(random.randint(4, 9))) for i in range(8)]
    items += [(10, "One-off"), (11, None), (12, ""), (13, "?!"), (None, "no name here at all"), (2, "sky high"), (2, "sky high")]
    documents = [(i, draw(random.randint(0, 80))) for i in range(40)]
    documents += [(50, None), (51, ""), (52, "one off, NO name here at all"), (53, "sky\nhigh " * 40), (54, "other words only")]
    return documents, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_equal_those_found_by_hand(spark, table, sample, block_bytes):
    documents, items = sample
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_text(table(documents), benchmark, window=5, block_bytes=block_bytes).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in rows}
    assert found == by_hand(documents, items, 5)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in rows)


def test_no_benchmark_and_no_documents(spark, table):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_benchmark_text(table([(1, "a b"), (2, None)]), nothing).collect()] == [0, 0]
    assert find_benchmark_text(table([]), nothing).count() == 0


def test_contaminated_documents_go_and_traces_are_cut(spark, table, tmp_path):
    item = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    long = " ".join(f"own{i}" for i in range(500))
    kept = drop_benchmark_text(spark, table([(1, f"{long} ({item}) end"), (2, item), (3, "free"), (4, None)]), str(tmp_path))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"{long} () end", 3: "free", 4: None}


def test_index_finds_every_place():
    rng = np.random.default_rng(3)
    text = rng.integers(0, 4, 3000)
    text[1000:1400] = text[200:600]
    text[-1] = 0
    index = PhraseIndex(text, 4)
    phrases = np.array([[1, 0, 0], [2, 3, 0], [3, 1, 2], [1, 1, 1]])
    lengths = np.array([1, 2, 3, 3])
    for phrase, size, low, high in zip(phrases, lengths, *index.search(phrases, lengths)):
        places = [i for i in range(len(text) - size) if (text[i : i + size] == phrase[:size]).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == places
