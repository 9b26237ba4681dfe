import random

import pytest
from by_hand import similar_groups

from aerostar.llm import shingle_join
from aerostar.llm.shingle_join import link_similar_documents


@pytest.fixture(scope="module")
def documents():
    random.seed(13)
    draw = lambda n: [random.choice("bcdfgl") + random.choice("aeiou") + random.choice("mnrst") for _ in range(n)]
    texts = [None, "", " ", "one", "ONE", "two", "one two three", "One\ttwo three", "É a", "é a", " ".join(draw(30_000))]
    passage = draw(30)
    for copies in [1] * 15 + [2] * 10 + [8] * 4 + [60]:
        base = draw(random.randint(3, 150))
        if random.random() < 0.3:
            base += passage
        for _ in range(copies):
            copy = list(base)
            for _ in range(random.randint(0, len(base) // 30)):
                copy[random.randrange(len(copy))] = draw(1)[0]
            texts.append(" ".join(copy))
    return list(zip(random.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("most_matches", [1, 4])
def test_groups_equal_those_found_by_hand(table, documents, monkeypatch, most_matches):
    monkeypatch.setattr(shingle_join, "MOST_MATCHES", most_matches)
    rows = link_similar_documents(table(documents)).collect()
    assert len(rows) == len(documents)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == similar_groups(documents, 4, 85)


def test_links_that_no_common_copy_explains(table):
    """Each text is similar to the next one only, so no single holder of a shingle links them all."""
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[8 * i : 8 * i + 150])) for i in range(30)]
    rows = link_similar_documents(table(chain)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == similar_groups(chain, 4, 85)
    assert {r.component_id for r in rows} == {0}


def test_rows_without_a_key_and_no_rows(table):
    rows = link_similar_documents(table([(None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "a b c")])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("5", "5"), ("5", "5"), ("7", "5"), ("None", "None")]
    assert link_similar_documents(table([])).count() == 0
