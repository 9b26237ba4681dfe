"""All names, numbers, addresses and keys here are made up for the tests."""

import re
import time
from datetime import date

import pytest

from aerostar.llm.pseudonyms import check_digit, hide, hide_personal_data, permute, replace_personal_data, session_secret

SECRET = b"a secret made up for the test"


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1009])
def test_permute_is_a_permutation(size):
    assert sorted(permute(i, size, SECRET, "x") for i in range(size)) == list(range(size))


def test_formats_and_validity_are_kept():
    card = "4111 1111 1111 1111"
    text, count = hide(f"pay {card}, born 1980-02-29 or 31/12/1999, ssn 123-45-6789, from 10.0.0.255.", SECRET)
    assert count == 5
    new = re.fullmatch(r"pay (\d{4} \d{4} \d{4} \d{4}), born (\S{10}) or (\d\d)/(\d\d)/(\d{4}), ssn \d{3}-\d\d-\d{4}, from ([\d.]+)\.", text)
    digits = new[1].replace(" ", "")
    assert int(digits[-1]) == check_digit(digits[:-1]) and new[1] != card
    date.fromisoformat(new[2])
    date(int(new[5]), int(new[4]), int(new[3]))
    assert all(0 <= int(x) <= 255 for x in new[6].split("."))


def test_equal_values_stay_linked_and_others_apart():
    one, two = hide("call +1 (212) 555-0101", SECRET)[0], hide("or +1 (212) 555-0101 now", SECRET)[0]
    assert one[5:] == two[3:-4] and one.startswith("call +1 (") and one != "call +1 (212) 555-0101"
    assert hide("+1 (212) 555-0102", SECRET)[0] != one[5:]
    assert hide("+1 (212) 555-0101", b"another")[0] != one[5:]


def test_numbers_that_are_not_valid_stay():
    text = "order 4111111111111112, version 1.2.3, ip 300.1.1.1, 2023-02-30, 000-12-3456, year 2024, pi 3.14159265358979"
    assert hide(text, SECRET) == (text, 0)


def test_documents(spark, table):
    key = "0123456789abcdef0123456789abcdef01234567"
    texts = [None, "", "no data", f'token = "{key}"!!', "Ann ann.b@example.org é", "9" * 100_000, "é 10.1.2.3"]
    rows = {r.doc_id: r for r in hide_personal_data(table(list(enumerate(texts))), "secret").collect()}
    assert [rows[i].n_replaced for i in range(7)] == [0, 0, 0, 1, 1, 0, 1]
    assert [rows[i].clean_text for i in (0, 1, 2, 5)] == [None, "", "no data", texts[5]]
    assert key not in rows[3].clean_text and "ann.b" not in rows[4].clean_text
    replaced = replace_personal_data(spark, table(list(enumerate(texts))), "")
    assert replaced.columns == ["doc_id", "text", "n_words", "key"] and replaced.count() == 7


def test_one_number_has_one_pseudonym_in_all_spellings():
    spellings = ["+12125550101", "+1 212 555 0101", "+1 (212) 555-0101", "+1.212.555.0101"]
    assert len({re.sub(r"\D", "", hide(f"call {x}.", SECRET)[0]) for x in spellings}) == 1
    assert hide("+44 20 7946 0018", SECRET)[0].startswith("+44 ") and hide("+353 20 913 1234", SECRET)[0].startswith("+353 ")


def test_very_long_texts_take_seconds():
    started = time.monotonic()
    assert hide("1980-02-28 " * 100_000, SECRET)[1] == 100_000
    word = "x" * 1_000_000
    assert hide(f"{word} a@b.example {word}@", SECRET)[1] == 1
    assert time.monotonic() - started < 30


def test_mail_addresses_in_a_row():
    text, count = hide("a@b.example+c.d@e.example, x@y@z.example, no@domain", SECRET)
    assert count == 3 and re.fullmatch(r"user\d{12}@mail.exampleuser\d{12}@mail.example, x@user\d{12}@mail.example, no@domain", text)


def test_a_secret_is_drawn_where_none_is_set(spark):
    assert session_secret(spark) != session_secret(spark)
    spark.conf.set("aerostar.pseudonyms.secret", "named for the test")
    try:
        assert session_secret(spark) == "named for the test"
    finally:
        spark.conf.unset("aerostar.pseudonyms.secret")
