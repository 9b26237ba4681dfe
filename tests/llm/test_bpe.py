import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from aerostar.llm.bpe import decode_texts, encode_corpus, encode_texts


def test_tokens_and_decoded_text_equal_the_library(table):
    random.seed(4)
    texts = [None, "", " \n", "<|endoftext|> a<|startoftext|>B <|x|>", "ΑΣ ΟΔΟΣ", "İstanbul ß ẞ", "á é", "!" * 999,
             "a" * 5000, "don't I'LL we've", "日本語 ४५ 🎉👩‍👩‍👧 ① ½", "word " * 20000, "same", "same"]
    texts += ["".join(random.choice("aàbcdesttrenhio' \n1!.-Σςİ'’sé́漢🎉…<|>") for _ in range(60)) for _ in range(300)]
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    documents = table(list(enumerate(texts)))
    rows = decode_texts(encode_texts(documents, [documents["doc_id"]])).collect()
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert len(rows) == len(texts)


def test_encoded_documents_keep_their_columns(spark, table):
    encoded = encode_corpus(spark, table([(1, "a"), (1, None)]), "")
    assert encoded.columns == ["doc_id", "text", "n_words", "key", "token_ids"]
    assert sorted(len(r.token_ids) for r in encoded.collect()) == [0, 1]
    assert encode_corpus(spark, table([]), "").count() == 0
