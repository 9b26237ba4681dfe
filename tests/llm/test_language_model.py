import math
import random
from collections import Counter

import numpy as np
import pytest
from by_hand import words_of

from aerostar.llm import language_model
from aerostar.llm.components import stored
from aerostar.llm.language_model import score_texts


def lower(text):
    return words_of((text or "").translate({c: c + 32 for c in range(65, 91)})) + [None]


@pytest.mark.parametrize("block_bytes", [1 << 23, 100])
def test_scores_equal_those_by_hand(table, monkeypatch, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    random.seed(6)
    draw = lambda n: " ".join(random.choice("abcdefgh") * random.randint(1, 4) for _ in range(n))
    lessons = [None, "", "Ab ab", "words seen once"] + [draw(random.randint(0, 50)) for _ in range(30)]
    texts = lessons[:5] + [None, "unseen words only", "", "É é", draw(3000), draw(40), draw(40)]
    counts = Counter(x for text in lessons for x in lower(text))
    pairs = Counter(x for text in lessons for x in zip([None] + lower(text), lower(text)))
    total = sum(counts.values())
    scale = total + len(counts) + 1
    rows = {r.doc_id: r for r in score_texts(table(list(enumerate(texts))), table(list(enumerate(lessons)))).collect()}
    for i, text in enumerate(texts):
        tokens = lower(text)
        single = [(counts[x] + 1) / scale for x in tokens]
        # A pair counts as the mean of all counts with as many binary digits, but never more than its words.
        known = lambda a, b: min(0.75 * 2 ** pairs[a, b].bit_length() - 0.5, counts[a], counts[b]) if pairs[a, b] else 0
        paired = [0.3 * known(a, b) / counts[a] + 0.7 * p if counts[a] else p
                  for a, b, p in zip([None] + tokens, tokens, single)]
        assert rows[i].base_score == pytest.approx(sum(map(math.log10, single)))
        assert rows[i].score == pytest.approx(sum(map(math.log10, paired)))
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(tokens), total)
        assert rows[i].n_known == sum(counts[x] > 0 for x in tokens)


def test_word_order_counts(table):
    phrase = "the cat sat on the old red mat by the door"
    lessons = [phrase] * 30 + ["mat red old door cat on by sat the the the"] * 2
    shuffled = " ".join(sorted(phrase.split()))
    rows = {r.doc_id: r for r in score_texts(table([(1, phrase), (2, shuffled)]), table(list(enumerate(lessons)))).collect()}
    assert rows[1].base_score == pytest.approx(rows[2].base_score)
    assert rows[1].score > rows[1].base_score > rows[2].score


def test_the_filter_gives_back_the_level_of_every_count():
    rng = np.random.default_rng(6)
    pairs = np.unique(rng.integers(0, 1 << 40, 60_000, dtype=np.uint64))
    seen, unseen = pairs[::2], pairs[1::2]
    counts = rng.integers(1, 40, len(seen))
    segment = language_model.filter_segment(seen, counts)
    levels = language_model.filter_levels(seen, segment)
    exact = np.array([int(n).bit_length() for n in counts])
    assert (levels >= exact).all() and (levels > exact).mean() < 0.02
    assert (language_model.filter_levels(unseen, segment) > 0).mean() < 0.02
    assert language_model.level_means(np.array([0, 1, 2, 3])).tolist() == [0, 1, 2.5, 5.5]


def test_scores_do_not_depend_on_how_the_filter_is_sliced(table, monkeypatch):
    """Made-up texts, looked up in one slice and in many."""
    random.seed(7)
    texts = table([(i, " ".join(random.choices("abcdefghijkl", k=60))) for i in range(40)])
    whole = score_texts(texts, texts).orderBy("doc_id").collect()
    monkeypatch.setattr(language_model, "SLICE_BYTES", 1 << 14)
    assert score_texts(texts, texts).orderBy("doc_id").collect() == whole


def test_words_and_pairs_are_counted_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 10)
    texts = [("x y", True)] * 9 + [("p q", True), ("q x", False)]
    blocks = stored(language_model.pack_texts(spark.createDataFrame(texts, "text string, learned boolean").coalesce(1)), "test-blocks")
    parts = language_model.count_codes(blocks, 512, 4)
    assert parts.selectExpr("sum(distinct)", "sum(tokens)").first() == (5, 30)
    levels = language_model.pair_levels(stored(parts, "test-counts"), 512)
    last = blocks.orderBy("block").toArrow()["rows"][-1]
    table, offsets, _, (_, where) = language_model._opened(last, 512)
    block = blocks.agg({"block": "max"}).first()[0]
    found = b"".join(bytes(x.levels) for x in levels.filter(levels.block == block).orderBy("part").collect())
    assert table["text"].to_pylist()[-1] == "q x"
    assert np.frombuffer(found, np.uint8)[where][-3:].tolist() == [0, 0, 0]


def test_pairs_seen_once_count_in_a_large_vocabulary(table):
    """Two and a half million distinct words, and more pairs: none may be left out."""
    lessons = [(i, " ".join(f"{i}-{j}" for j in range(5000))) for i in range(500)]
    texts = [(1, "7-1 7-2 7-3 7-4"), (2, "7-4 7-2 7-1 7-3")]
    rows = {r.doc_id: r for r in score_texts(table(texts), table(lessons)).collect()}
    assert rows[1].base_score == pytest.approx(rows[2].base_score)
    assert rows[1].score > rows[2].score + 10


def test_nothing_to_learn_from_and_nothing_to_score(table):
    rows = score_texts(table([(1, "a b"), (None, None)]), table([])).collect()
    assert [(r.n_known, r.base_score) for r in rows] == [(0, 0.0), (0, 0.0)]
    assert score_texts(table([]), table([(1, "a")])).count() == 0
