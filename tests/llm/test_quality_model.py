import random

from aerostar.llm.quality_model import score_quality


def test_held_out_texts_are_told_apart(spark, table):
    random.seed(2)
    draw = lambda n: [random.choice("bcdfgl") + random.choice("aeiou") + random.choice("mnrst") for _ in range(n)]
    texts, labels = [], []
    for i in range(600):
        good = i % 3 > 0
        words = draw(random.randint(5, 80))
        texts.append(" ".join(words) if good else random.choice([" | ".join(words), " ".join([words[0]] * 30)]))
        labels.append((i, int(good)))
    texts += [None, "", " ", "word", "long " * 50000]
    labelled = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = {r.doc_id: r.score for r in score_quality(table(list(enumerate(texts))), labelled).collect()}
    assert len(rows) == len(texts) and all(0 <= x <= 1 for x in rows.values())
    right = [(rows[i] >= 0.5) == bool(label) for i, label in labels if i % 5 == 0]
    assert sum(right) / len(right) > 0.95
    assert rows[600] == rows[601]


def test_without_labels_every_score_is_one_half(spark, table):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(table([(1, "a b"), (1, None)]), nothing).collect()] == [0.5, 0.5]
    assert score_quality(table([]), nothing).count() == 0
