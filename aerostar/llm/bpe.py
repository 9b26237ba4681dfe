"""Byte-pair encoding and decoding of whole texts.

Texts are cut into pieces as the tokenizer's file says. Each distinct piece is
encoded once, many at a time: their symbols lie in one flat array, every round
looks up all neighbouring pairs in the sorted merge rules by binary search and
merges the best pair of every piece. Results equal those of the tokenizers
library.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostar.llm.words import map_texts, text_array

# Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED_PIECES = 200_000
_NO_RULE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Encoder and decoder for a tokenizer file with byte-level BPE and word ends."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        model = file["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1

        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], dtype=np.int64)
        self.final = np.array([vocabulary[x + end] for x in letters], dtype=np.int64)

        rules = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in model["merges"]], dtype=np.int64)
        keys = rules[:, 0] * self.size + rules[:, 1]
        self.ranks = np.argsort(keys)
        self.keys, self.merged = keys[self.ranks], rules[self.ranks, 2]
        # A rule whose result takes part in an earlier rule must be applied one place at a time.
        earliest = np.full(self.size, len(rules))
        np.minimum.at(earliest, rules[:, :2].ravel(), np.repeat(np.arange(len(rules)), 2))
        self.one_by_one = earliest[rules[:, 2]] < np.arange(len(rules))

        names = [""] * self.size
        for name, number in [*vocabulary.items(), *self.special.items()]:
            names[number] = name
        encoded = [(name + " ").encode() for name in names]
        self.name_starts = np.concatenate([[0], np.cumsum([len(x) for x in encoded])])
        self.names = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.starts, self.tokens = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces in one array, and how many each has. No piece may be empty."""
        lengths = np.array([len(x) for x in pieces], dtype=np.int64)
        piece = np.repeat(np.arange(len(pieces)), lengths)
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        done = []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            fits = (self.keys[at] == keys) & (piece[:-1] == piece[1:])
            ranks = np.append(np.where(fits, self.ranks[at], _NO_RULE), _NO_RULE)
            starts = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            sizes = np.diff(np.append(starts, len(piece)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = best == _NO_RULE
            done.append((piece[finished], symbols[finished]))

            chosen = np.flatnonzero((ranks == best) & ~finished)
            # Of places that overlap, every other one counts, from the left.
            fresh = np.append(True, np.diff(chosen) > 1)[: len(chosen)]
            run = np.maximum.accumulate(np.where(fresh, chosen, 0))
            first = np.append(True, piece[chosen][1:] != piece[chosen][:-1])[: len(chosen)]
            chosen = chosen[((chosen - run) % 2 == 0) & (first | ~self.one_by_one[ranks[chosen]])]
            symbols[chosen] = self.merged[at[chosen]]
            stays = ~finished
            stays[chosen + 1] = False
            symbols, piece = symbols[stays], piece[stays]
        owner = np.concatenate([x[0] for x in done]) if done else piece
        tokens = np.concatenate([x[1] for x in done]) if done else symbols
        order = np.argsort(owner, kind="stable")
        return tokens[order].astype(np.int32), np.bincount(owner, minlength=len(pieces))

    def cut(self, text: str) -> list[str]:
        """The pieces of a text, special tokens among them."""
        if "<" not in text:
            # Lower case is taken letter by letter, so a final sigma stays like any other.
            return self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        pieces = []
        for part in self.special_pattern.split(text):
            if part in self.special:
                pieces.append(part)
            else:
                pieces += self.pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return pieces

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and the offsets between them."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self._forget()
        known, pieces, counts = len(self.numbers), [], [0]
        for text in texts:
            pieces += self.cut(text)
            counts.append(len(pieces))
        numbers = np.fromiter(map(self.numbers.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        if len(self.numbers) > known:
            self._learn(list(self.numbers)[known:])
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.tokens[_ranges(starts, sizes, ends)], ends[counts]

    def _learn(self, pieces: list[str]) -> None:
        tokens, sizes = self.merge([x.encode("utf-8", "surrogatepass") for x in pieces])
        for i in [i for i, piece in enumerate(pieces) if piece in self.special]:
            # A special token is one token, whatever its letters would give.
            start = int(sizes[:i].sum())
            tokens = np.concatenate([tokens[:start], [self.special[pieces[i]]], tokens[start + sizes[i] :]])
            sizes[i] = 1
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def decode(self, tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts from tokens: their names in the vocabulary, joined by one space."""
        starts = self.name_starts[tokens]
        sizes = self.name_starts[tokens + 1] - starts
        filled = offsets[:-1] < offsets[1:]
        # The last name of a text takes no space along.
        sizes[offsets[1:][filled] - 1] -= 1
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return text_array(self.names[_ranges(starts, sizes, ends)], np.diff(ends[offsets]))


def _ranges(starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start on, as many as its size."""
    return np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)


_ready: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for this file, made once."""
    if definition not in _ready:
        _ready[definition] = WordTokenizer(definition)
    return _ready[definition]


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the word-level BPE in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(
    documents: DataFrame, columns: list[Column], text: str = "text", tokenizer: str | None = None, decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` to ``columns``: the tokens of the whole text.

    ``tokenizer`` is the path of a tokenizer file. The names of special tokens
    in a text are encoded as those tokens. A null or empty text has no tokens.
    With ``decoded``, a column of that name holds the text that the tokens
    decode to, made in the same pass.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def encode(texts: pa.Array) -> list:
        ready = _tokenizer(shared.value)
        tokens, offsets = ready.encode(texts.fill_null("").to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens))
        return [lists, ready.decode(tokens, offsets)] if decoded else [lists]

    made = "token_ids array<int>" + ", decoded string" * decoded
    return map_texts(documents, columns, documents[text], encode, made)


def decode_texts(encoded: DataFrame, tokens: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded`` to a table: the names of its tokens joined by one space; null for null tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    place = encoded.columns.index(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            sizes = column.value_lengths().fill_null(0).to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            decoded = _tokenizer(shared.value).decode(column.flatten().to_numpy(), offsets)
            if column.null_count:
                decoded = pc.if_else(column.is_null(), None, decoded)
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.names)

    return encoded.mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    decoded = encode_texts(documents, [documents["doc_id"]], decoded=True)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with the tokens of their text in ``token_ids``."""
    source = documents.select(*[documents[c].alias(f"its {c}") for c in documents.columns])
    encoded = encode_texts(source, [source[c] for c in source.columns], "its text")
    return encoded.select(*[F.col(f"`its {c}`").alias(c) for c in documents.columns if c != "token_ids"], "token_ids")
