from collections import Counter

from by_hand import words_of

from aerostar.llm.quality_rules import clean_lines, drop_poor_documents

PROSE = "The river rose again that night and the whole town went up to look at it."


def by_hand(text):
    words = words_of(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if counts[window] > 1 for j in range(5)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if words_of(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeats, len(repeated)


def test_figures_equal_those_counted_by_hand(table):
    texts = [None, "", " \n\t", "\n", "a", "a\na", "a\n\na\n", "é ü x <b>\r\n", f"{PROSE}\n{PROSE}\n{PROSE}",
             "one two three four five one two three four five", "x " * 5000, PROSE, PROSE, "a b\x0bc\x0cd $%&"]
    rows = clean_lines(table(list(enumerate(texts)))).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: by_hand(text) for i, text in enumerate(texts)}


def test_failing_lines_go_and_poor_documents_are_rejected(table):
    menu = "Home | News | Sport | Shop"
    texts = [PROSE, f"{menu}\n{PROSE}\nAll rights reserved.", f"{PROSE}\n" + f"{menu}\n" * 9, "Too short.", None]
    rows = {r.doc_id: r for r in clean_lines(table(list(enumerate(texts)))).collect()}
    assert [rows[i].kept for i in range(5)] == [True, True, False, False, False]
    assert rows[1].clean_text == f"{PROSE}\n"
    assert rows[0].clean_text == PROSE
    kept = drop_poor_documents(None, table(list(enumerate(texts))), "")
    assert kept.columns == ["doc_id", "text", "n_words", "key"]
    assert {r.doc_id: r.text for r in kept.collect()} == {0: PROSE, 1: f"{PROSE}\n"}


def test_a_long_line_may_mention_a_boilerplate_phrase(table):
    article = " ".join(f"{word}{i}" for i in range(9) for word in PROSE.split()) + " See our Privacy Policy."
    rows = {r.doc_id: r for r in clean_lines(table([(1, article), (2, f"{PROSE}\nPrivacy policy and terms of use")])).collect()}
    assert (rows[1].kept, rows[1].clean_text) == (True, article)
    assert (rows[2].kept, rows[2].clean_text) == (True, f"{PROSE}\n")


def test_columns_of_any_name_stay(table):
    rows = table([(1, PROSE), (2, None)]).withColumnsRenamed({"n_words": "is_kept", "key": "others"})
    kept = drop_poor_documents(None, rows, "")
    assert kept.columns == ["doc_id", "text", "is_kept", "others"]
    assert kept.collect() == [(1, PROSE, "x", None)]


def test_an_empty_table_gives_an_empty_one(table):
    assert clean_lines(table([])).count() == 0
