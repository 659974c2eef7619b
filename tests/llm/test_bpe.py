"""Test BPE encoding and decoding against the reference `tokenizers` library."""

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strainloom.llm.bpe import decode_ids, encode_texts, load_byte_bpe
from strainloom.llm.corpus import tokenizer_file
from strainloom.llm.queries import bpe_round_trip
from tests.comparison import make_df, sort_rows, collect_sorted, query_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows

FRAGMENTS = [
    "'s",
    "'",
    "'re",
    "'ll",
    "l",
    "the",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "1",
    "²",
    "é",
    "😀",
    "!",
]
FRAGMENTS.append("<|endoftext|>")


def encode_packed_ids(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def test_word_boundaries_and_long_words_match_reference(byte_bpe, byte_library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(4000)]
    texts += [
        "a" * 5001,
        " " * 700 + "x",
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
    ]
    texts += [
        "".join(rng.choices("=-*", weights=(200, 5, 1), k=20_000)),
        "".join(map(chr, range(0xD800))),
    ]
    ids, offsets = byte_bpe.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i] : offsets[i + 1]].tobytes() == encode_packed_ids(
            byte_library, text
        ), text[:80]


def test_edge_case_rows_round_trip(spark, byte_bpe, byte_library):
    rows = make_edge_case_rows()
    encoded_df = encode_texts(make_documents_df(spark, rows), byte_bpe)
    assert collect_sorted(encoded_df.select("doc_id", "ids")) == sort_rows(
        (doc_id, encode_packed_ids(byte_library, text)) for doc_id, text in rows
    )
    assert collect_sorted(decode_ids(encoded_df, byte_bpe)) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        encode_texts(make_documents_df(spark, []), byte_bpe, decode=True).collect()
        == []
    )


def test_decoding_arbitrary_ids_matches_reference(spark, byte_bpe, byte_library):
    rng = random.Random(2)
    sequences = [
        rng.choices([*range(90, 256), 50256, 70000], k=rng.randrange(8))
        for _ in range(300)
    ]
    rows = [
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in enumerate(sequences)
    ]
    expected = [
        (doc_id, byte_library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    decoded_df = decode_ids(
        make_df(spark, "doc_id long, ids binary", [(-1, None), *rows]), byte_bpe
    )
    assert collect_sorted(decoded_df) == [(-1, ""), *expected]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_byte_bpe(tokenizer_file("word_bpe_49k.json"))


def test_report_contains_token_counts_and_digests(spark, small_sample, byte_library):
    expected = []
    for doc_id, text in query_rows("SELECT doc_id, text FROM documents", small_sample):
        ids = encode_packed_ids(byte_library, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert collect_sorted(bpe_round_trip(spark, small_sample)) == sort_rows(expected)
