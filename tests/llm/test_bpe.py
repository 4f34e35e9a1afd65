"""Test BPE encoding against tiktoken, and the encode/decode round trip."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from wearily.llm.perfect_hash import PerfectHash
from wearily.llm.pre_tokens import PreTokenizer
from wearily.llm.token_ids import tokenizer_path

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def pack_ids(*ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(tokenizer_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: pack_ids(*encoding.encode_ordinary(text or ""))


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=3), min_size=1, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
    assert 0 <= table.slots([b"no key"])[0] < len(keys)


@settings(deadline=None, database=None, max_examples=300)
@given(text=st.text() | st.text("ab '\n1é😀中\u2003\u088f\U00011de0"))
def test_encoding_matches_tiktoken(vocabulary, plain_ids, text):
    pre_tokens = PreTokenizer(SPLIT_PATTERN).split(pa.array([text])).flatten()
    assert b"".join(vocabulary.encode(pre_tokens, {}).to_pylist()) == plain_ids(text)


def test_all_unicode_letters_and_digits_match_tiktoken(spark, vocabulary, plain_ids):
    # After a letter or digit, 's is a token; after a symbol, the apostrophe groups with the symbol.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = ["'s".join(characters[i : i + 500]) for i in range(0, len(characters), 500)]
    rows = collect_dicts(encode_texts(documents(spark, texts), vocabulary))
    assert len(rows) == len(texts)
    assert [row["doc_id"] for row in rows if row["ids"] != plain_ids(row["text"])] == []


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ids = Vocabulary(BYTE_VOCABULARY | {b"abc": 256, b"aa": 257}).encode(
        pa.array(["abc", "abcd", "aaa"]), {}
    )
    assert ids.to_pylist() == [pack_ids(256), pack_ids(*b"abcd"), pack_ids(257, 97)]


def test_edge_case_rows_round_trip(spark, vocabulary, plain_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(0, 250_000)]
    docs = with_conflicting_columns(
        documents(spark, texts, [(3, "one"), (None, "é")]), "ids", "decoded"
    )
    rows = collect_dicts(decode_ids(encode_texts(docs, vocabulary), vocabulary))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert row["ids"] == plain_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()
    assert collect_dicts(encode_texts(docs.limit(0), vocabulary)) == []


def test_invalid_ids_decode_to_null(spark, vocabulary):
    id_buffers = [
        None,
        b"\x01",
        pack_ids(vocabulary.ranks[b"\xff"]),
        pack_ids(5, 2**32 - 1),
        b"",
    ]
    decoded_df = decode_ids(
        make_df(spark, list(enumerate(id_buffers)), "n int, ids binary", 1), vocabulary
    )
    texts = [text for _, text in collect_sorted_tuples(decoded_df, "n", "decoded")]
    assert texts == [None, None, b"\xff", None, b""]


def test_sample_data_round_trips(spark, data_dir, plain_ids):
    def digest(data):
        return hashlib.sha256(data).hexdigest()

    assert collect_sorted_tuples(queries.token_round_trips(spark, data_dir)) == [
        (doc_id, len(ids := plain_ids(text)) // 4, digest(ids), digest(text.encode()))
        for doc_id, text in sorted(load_sample_texts(spark, data_dir).items())
    ]
