"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that identify people are found by their form and validated
(check digits, number ranges, real calendar dates). Each becomes an integer
within its format's range, a Feistel network keyed with a secret permutes that
range, and the result is written back in the same format. Equal values get
equal pseudonyms in every document, so links between documents survive; and
since it is a permutation, different values never fall together.
"""

from __future__ import annotations

import ipaddress
import math
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.llm.words import map_texts, span_sums, text_buffer

SECRET_CONF = "aerostar.pseudonyms.secret"
_ROUNDS = 8


def permute(value: int, size: int, secret: bytes, purpose: str) -> int:
    """A keyed permutation of the integers from 0 up to ``size``.

    A Feistel network over the smallest square that holds the range; results
    outside the range are permuted again until one falls inside.
    """
    side = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for turn in range(_ROUNDS):
            message = f"{purpose}:{size}:{turn}:{right}".encode()
            step = int.from_bytes(blake2b(message, key=secret[:64]).digest(), "big")
            left, right = right, (left + step) % side
        value = left * side + right
        if value < size:
            return value


def _refill(form: str, digits: str) -> str:
    """Put new digits in the places of the old ones, leaving spaces and marks as they are."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in form)


def check_digit(digits: str) -> int:
    """The Luhn digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, secret: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    body = digits[:-1]
    if len(set(digits)) == 1 or check_digit(body) != int(digits[-1]):
        return None
    body = f"{permute(int(body), 10 ** len(body), secret, 'card'):0{len(body)}}"
    return _refill(text, body + str(check_digit(body)))


# Country calling codes: 1 and 7, the ones of two digits, and all others with three.
_COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")


def _phone(text: str, secret: bytes) -> str | None:
    """The country code stays; spaces and marks do not matter to the number."""
    digits = re.sub(r"\D", "", text)
    code = _COUNTRY.match(digits)[0] if text[0] == "+" else ""
    number = digits[len(code) :]
    if not 7 <= len(number) <= 12:
        return None
    return _refill(text, f"{code}{permute(int(number), 10 ** len(number), secret, 'phone'):0{len(number)}}")


def _social_security(text: str, secret: bytes) -> str | None:
    """Area 001 to 899 but not 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 898 * 99 * 9999, secret, "social security"), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, secret: bytes) -> str | None:
    try:
        number = int(ipaddress.IPv4Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute(number, 1 << 32, secret, "address")))


_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()


def _date(text: str, secret: bytes) -> str | None:
    """Days of the years 1900 to 2099; both orders of day and month are tried, day first."""
    parts = re.split(r"\D", text)
    mark = text[len(parts[0])]
    orders = ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1))
    for order in orders:
        try:
            day = date(*(int(parts[i]) for i in order)).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            moved = date.fromordinal(_FIRST_DAY + permute(day, _DAYS, secret, "date"))
            values = dict(zip(order, (f"{moved.year:04}", f"{moved.month:02}", f"{moved.day:02}")))
            return mark.join(values[i] for i in range(3))
    return None


def _digest(text: str, secret: bytes, purpose: str) -> int:
    return int.from_bytes(blake2b(f"{purpose}:{text}".encode(), key=secret[:64]).digest(), "big")


def _mail(text: str, secret: bytes) -> str:
    """Names have no fixed range to permute, so a keyed digest stands for them."""
    return f"user{_digest(text.lower(), secret, 'mail') % 10**12:012}@mail.example"


def _access_key(text: str, secret: bytes) -> str:
    """Keys of hexadecimal digits keep length and case."""
    moved = f"{permute(int(text, 16), 16 ** len(text), secret, 'access key'):0{len(text)}x}"
    return moved.upper() if text.upper() == text else moved


KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    # Words without an @ match too, so that each is passed over at once.
    "mail": (r"[\w.+%-]++(?:@[\w-]++(?:\.[\w-]++)+)?", _mail),
    "access_key": (r"(?<![0-9A-Za-z])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])", _access_key),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?<![\d/.-])(?:\d{4}-\d\d-\d\d|\d\d([/.-])\d\d\1\d{4})(?![\d/-])", _date),
    "social_security": (r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social_security),
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)", _phone),
    "card": (r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])", _card),
}
_PATTERNS = [(name, re.compile(pattern), change) for name, (pattern, change) in KINDS.items()]
_DIGIT_OR_AT = np.isin(np.arange(256), np.frombuffer(b"0123456789@", dtype=np.uint8))


@lru_cache(maxsize=100_000)
def _pseudonym(kind: int, text: str, secret: bytes) -> str | None:
    return _PATTERNS[kind][2](text, secret)


def hide(text: str, secret: bytes) -> tuple[str, int]:
    """The text with pseudonyms in place of personal data, and how many there are.

    Kinds are tried in the order of ``KINDS``; what one has replaced is not looked at again.
    """
    spans: list[tuple[int, int, str]] = []
    for kind, (name, pattern, _) in enumerate(_PATTERNS):
        if name == "mail" and "@" not in text:
            continue
        # Both the spans and the matches are in order, so each is looked at once.
        found, at = [], 0
        for match in pattern.finditer(text):
            start, end = match.span()
            if name == "mail" and "@" not in match[0]:
                continue
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            if at < len(spans) and spans[at][0] < end:
                continue
            fresh = _pseudonym(kind, match[0], secret)
            if fresh is not None:
                found.append((start, end, fresh))
        spans = sorted(spans + found)
    pieces, last = [], 0
    for start, end, fresh in spans:
        pieces += [text[last:start], fresh]
        last = end
    return "".join([*pieces, text[last:]]), len(spans)


def hide_personal_data(
    documents: DataFrame, secret: str, columns: list[Column] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Replace personal data in every text by pseudonyms.

    Covers card, phone and social security numbers, dates, network and mail
    addresses and hexadecimal access keys. Numbers that fail their check are
    left alone. Returns the key column (or ``columns``), ``n_replaced`` and
    ``clean_text``, for every input row. A null text stays null and an empty
    one empty. The same ``secret`` gives the same pseudonyms in any run.
    """
    hidden = secret.encode()

    def clean(texts: pa.Array) -> list:
        data, offsets = text_buffer(texts)
        # Texts without a digit or an @ can hold nothing of the kind and stay bytes.
        suspect = pa.array(span_sums(_DIGIT_OR_AT[data], offsets[:-1], offsets[1:]) > 0)
        found = [hide(value, hidden) for value in texts.filter(suspect).to_pylist()]
        fresh = pc.replace_with_mask(texts, suspect, pa.array([x[0] for x in found], texts.type))
        numbers = np.zeros(len(texts), dtype=np.int64)
        numbers[suspect.to_numpy(zero_copy_only=False)] = [x[1] for x in found]
        return [numbers, fresh]

    columns = [documents[key]] if columns is None else columns
    return map_texts(documents, columns, documents[text], clean, "n_replaced long, clean_text string")


def session_secret(spark: SparkSession) -> str:
    """The secret that the session names, or else a random one that nobody knows afterwards.

    Without a named secret, pseudonyms are linked within one run only.
    """
    return spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)


def documents_with_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and how many it has."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    hidden = hide_personal_data(documents, session_secret(spark))
    return hidden.select("doc_id", F.col("clean_text").alias("text"), "n_replaced")


def replace_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The same documents with pseudonyms in their texts."""
    others = [documents[c].alias(f"its {c}") for c in documents.columns if c != "text"]
    hidden = hide_personal_data(documents, session_secret(spark), others)
    fresh = {"text": F.col("clean_text"), "n_chars": F.char_length("clean_text").cast("long")}
    return hidden.select(*[fresh.get(c, F.col(f"`its {c}`")).alias(c) for c in documents.columns])
