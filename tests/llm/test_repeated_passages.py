import random
from collections import Counter

from by_hand import words_of

from aerostar.llm.repeated_passages import remove_repeated_passages


def by_hand(texts, window):
    split = [words_of(text) for text in texts]
    counts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    rows = []
    for words in split:
        gone = {i + j for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1
                for j in range(window)}
        rows.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return rows


def test_removed_words_equal_those_found_by_hand(table):
    random.seed(5)
    draw = lambda n: [random.choice("abcdefgh") + random.choice("xyz") for _ in range(n)]
    shared = draw(12)
    texts = [None, "", "  \n ", " ".join(shared[:4]), " ".join(shared), "\n".join(shared) + " ", "a " * 30,
             "the end", "the end", "é ü ß " * 7]
    for _ in range(60):
        words = draw(random.randint(0, 60))
        if random.random() < 0.4:
            at = random.randint(0, len(words))
            words[at:at] = shared[random.randint(0, 4) :]
        texts.append(random.choice([" ", "\n", " \t"]).join(words))
    for window in (5, 8):
        rows = remove_repeated_passages(table([(i, t) for i, t in enumerate(texts)]), window=window).collect()
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows}
        assert found == dict(enumerate(by_hand(texts, window)))


def test_repeated_keys_and_an_empty_table(table):
    rows = remove_repeated_passages(table([(1, "a b c"), (1, "a b c"), (None, "a b d")]), window=3).collect()
    assert sorted((str(r.doc_id), r.kept_text) for r in rows) == [("1", ""), ("1", ""), ("None", "a b d")]
    assert remove_repeated_passages(table([])).count() == 0
