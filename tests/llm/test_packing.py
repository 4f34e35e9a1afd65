"""Test that sequence packing is lossless and fills the context windows."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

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
from wearily.llm.packing import balance_steps, pack_documents
from wearily.llm.tiers import DocumentSlice, pack_sequences
from wearily.llm.token_ids import tokenizer_path
from wearily.llm.tokenizing import TextEncoder


def reference_token_ids(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


def group_contiguous_pieces(pieces, key, offset_col):
    """Group pieces by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous["length"] for previous in groups[piece[key]]
        )
        groups[piece[key]].append(piece)
    return groups


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 150)),
    st.sampled_from([(4, 16, 64), (64,), (7, 8), (1, 50)]),
)
def test_packing_uses_each_token_once_and_fills_windows(lengths, tiers):
    sequences = list(pack_sequences(lengths, tiers))
    all_pieces = [piece for _, pieces in sequences for piece in pieces]
    positions = [
        (piece.document, piece.start + i)
        for piece in all_pieces
        for i in range(piece.length)
    ]
    assert sorted(positions) == [
        (d, i) for d, length in enumerate(lengths) for i in range(length)
    ]
    padding = [
        window - sum(piece.length for piece in pieces) for window, pieces in sequences
    ]
    assert not any(padding[:-1]) and all(
        0 <= pad_length < min(tiers) for pad_length in padding
    )


def test_gaps_are_filled_with_whole_documents_from_shorter_tiers():
    assert list(pack_sequences([13, 3, 4, 2, 2], (4, 16))) == [
        (16, [DocumentSlice(13, 0, 0), DocumentSlice(3, 1, 0)]),
        (4, [DocumentSlice(4, 2, 0)]),
        (4, [DocumentSlice(2, 4, 0), DocumentSlice(2, 3, 0)]),
    ]


@pytest.mark.parametrize(
    "name, by_word", [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_are_packed_losslessly(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        *(generate_text(n, 3 * n) for n in range(80)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "ids", "start", "window")
    encoder = TextEncoder(spark, tokenizer_path(name), by_word)
    pieces = collect_dicts(pack_documents(docs, encoder, 1, pool_tokens=4000))
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in enumerate(reference_token_ids(texts, name)):
        assert b"".join(piece["ids"] for piece in by_document[doc_id]) == ids.tobytes()
    for *_, last in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert last["offset"] + last["length"] <= last["window"]


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = np.random.default_rng(0)
    fragments = [
        *" \n.,'!-_1aJÉß×İǅ\u030c\u00a0\x1c中",
        "Word",
        "'S",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = ["".join(rng.choice(fragments, n % 12)) for n in range(20_000)]
    texts = pa.array(
        [*random_texts, *(f"A{chr(code_point)}." for code_point in range(0x3100))]
    )
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    per_word_ids, full_text_ids = (
        TextEncoder(spark, path, by_word).encode(texts) for by_word in (True, False)
    )
    assert per_word_ids.to_pylist() == full_text_ids.to_pylist()
    with pytest.raises(ValueError, match="marks word ends"):
        TextEncoder(spark, tokenizer_path("byte_bpe_50k.json"), by_word=True)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    encoder = TextEncoder(
        spark, tokenizer_path(queries.PACKING_TOKENIZER), by_word=True
    )

    def pack_rows(rows):
        return balance_steps(pack_documents(documents(spark, [], rows), encoder, 1))

    rows = [(None, None), (5, "cat"), (5, "cat")]
    assert collect_sorted_tuples(pack_rows(rows), "doc_id", "length") == [
        (None, 1),
        (5, 2),
        (5, 2),
    ]
    assert collect_dicts(pack_rows([])) == []


def test_steps_use_one_tier_and_balance_load_across_devices(spark):
    rows = [(n, 8, length) for n in range(8) for length in (n, 8 - n)] + [
        (20, 4, 4),
        (21, 4, 3),
    ]
    pieces_df = make_df(spark, rows, "sequence_id bigint, window int, length bigint")
    balanced_df = balance_steps(
        with_conflicting_columns(pieces_df, "step", "cost"), devices=2, device_tokens=16
    )
    costs = Counter()
    for piece in collect_dicts(balanced_df):
        costs[piece["step"], piece["window"], piece["device"]] += piece["length"] ** 2
    assert costs == {
        (0, 4, 0): 9,
        (0, 4, 1): 16,
        (1, 8, 0): 32 + 40,
        (1, 8, 1): 34 + 34,
        (2, 8, 0): 40 + 64,
        (2, 8, 1): 50 + 50,
    }


def test_sample_data_is_packed_with_little_padding(spark, data_dir):
    texts = load_sample_texts(spark, data_dir)
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir))
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        assert sum(piece["length"] for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] :][: piece["length"]]
            )
    last_pieces = [
        group[-1]
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert sum(piece["length"] for piece in pieces) > 0.999 * sum(
        last["window"] for last in last_pieces
    )
