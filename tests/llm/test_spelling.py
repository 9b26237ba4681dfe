import random
import re
import zlib
from collections import Counter

from aerostar.llm import spelling
from aerostar.llm.spelling import group_spellings, misspelt_words


def edits(word, letters):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + x + b for a, b in cut for x in letters}
    return (found | {a + x + b[1:] for a, b in cut if b for x in letters}) - {word}


def by_hand(counts):
    letters = set("".join(counts))
    near = {word: edits(word, letters) & counts.keys() for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    rows = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return rows


def test_forms_equal_those_found_by_hand(spark, monkeypatch):
    random.seed(11)
    letters = "abeinrstéÿà×"
    words = ["".join(random.choices(letters, k=random.randint(6, 12))) for _ in range(60)]
    words += ["a" * 5000, "a" * 5001, "a" * 2500 + "b" + "a" * 2500, "aaaaaa", "aaaaaaa"]
    for base in list(words):
        words += random.sample(sorted(edits(base, "aé")), 3) if len(base) < 100 else []
    words += random.sample(sorted(edits(words[70], "ne")), 8)
    counts = {word: random.choice([5, 6, 25, 30, 150, 900, 900, 5000]) for word in words}
    # Ties, and a path of several forms.
    counts |= {"zzzzzz": 5, "zzzzzy": 25, "zzzzxy": 125, "zzzvxy": 625, "zzwvxy": 3125, "tttttt": 5, "ttttta": 40, "tttttb": 40}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = group_spellings(table).collect()
    assert len(rows) == len(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == by_hand(counts)


def test_small_cells_split_into_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART_LETTERS", 20)
    counts = {"".join(x): 5 + i for i, x in enumerate({tuple(random.sample("stuvwx", 6)) for _ in range(200)})}
    counts |= {word[:-1] + "o": 90 for word in list(counts)[:50]}
    rows = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == by_hand(counts)


def test_words_of_texts(table):
    random.seed(4)
    texts = [(None, "Some text"), (1, None), (2, ""), (3, "x" * 100_000), (5, "Émile, ÉCOLE École's naïve÷×word\nab1cd αβγ")]
    texts += [(i, " ".join(random.choices(["Alpha", "beta", "GAMMA", "délta"], k=9))) for i in range(10, 2000)]
    expected = Counter()
    for key, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate({c: c + 32 for c in range(65, 91)})
            chance = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            at = chance % len(word)
            expected[word[:at] + word[at + 1 :] if chance % 199 == 0 else word] += 1
    found = Counter(r.word for r in misspelt_words(table(texts)).collect())
    assert found == expected and any(len(word) == 3 for word in found)


def test_no_words(table):
    assert group_spellings(spelling.count_words(misspelt_words(table([])), spelling.F.col("word"))).count() == 0
