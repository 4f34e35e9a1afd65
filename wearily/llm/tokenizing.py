"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wearily.llm.arrow_texts import map_chunks, get_bytes_and_offsets
from wearily.llm.token_ids import ID_TYPE, encode_by_piece, recall, create_worker_cache

# Larger chunks have a lower proportion of distinct words.
_WORD_CHUNK_BYTES = 4 * 2**20
_WORDS_PER_CALL = 256
# Letters defined in every Unicode version, except U+0130, whose lowercase ends in a combining mark.
_LATIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-įı-ɏ]+$"


class TextEncoder:
    """Encodes texts as token ids within a task, without special tokens, padding or truncation.

    ``by_word`` is for BPE tokenizers that lowercase, drop whitespace and add an end-of-word suffix
    to each run of letters. Each worker then encodes a word once and caches its ids, which gives the
    same result several times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        self._definition = spark.sparkContext.broadcast(definition)
        self._ends_word = _word_end_mask(json.loads(definition)) if by_word else None
        self._words = create_worker_cache(spark)
        self._loaded = create_worker_cache(spark)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must not be null."""
        if self._ends_word is None:
            return map_chunks(self._encode_whole, texts)
        return map_chunks(self._encode_by_word, texts, _WORD_CHUNK_BYTES)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in self._ids(texts.to_pylist())], pa.binary()
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        def encode_parts(parts: pa.Array) -> pa.Array:
            part_list = parts.to_numpy(zero_copy_only=False).tolist()
            return recall(self._words.value, part_list, self._encode_new)

        return encode_by_piece(
            pc.ascii_split_whitespace(texts),
            lambda words: encode_by_piece(_split_punctuation(words), encode_parts),
        )

    def _encode_new(self, parts: list[str]) -> list[bytes]:
        words = list(filter(str.isalpha, parts))
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        word_ids = chain.from_iterable(map(self._encode_together, batches))
        non_word_ids = map(
            np.ndarray.tobytes,
            self._ids([part for part in parts if not part.isalpha()]),
        )
        return [next(word_ids if part.isalpha() else non_word_ids) for part in parts]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode alphabetic words as one text for a 2x speedup, then split the ids at word ends."""
        (ids,) = self._ids([" ".join(words)])
        end_offsets = ID_TYPE.itemsize * (np.flatnonzero(self._ends_word[ids]) + 1)
        if len(end_offsets) != len(words):
            return [word_ids.tobytes() for word_ids in self._ids(words)]
        packed = ids.tobytes()
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        encodings = self._tokenizer().encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(encoding.ids, ID_TYPE) for encoding in encodings)

    def _tokenizer(self) -> Tokenizer:
        cache = self._loaded.value
        if not cache:
            # Disable tokenizer parallelism because Spark gives each task one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(self._definition.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            cache["tokenizer"] = tokenizer
        return cache["tokenizer"]


def _word_end_mask(definition: dict) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that end a word."""
    suffix = definition["model"].get("end_of_word_suffix")
    vocabulary = definition["model"]["vocab"]
    if not suffix or "Lowercase" not in json.dumps(definition["normalizer"]):
        raise ValueError(
            "by_word needs a tokenizer that lowers the case and marks word ends"
        )
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    return mask


def _split_punctuation(words: pa.Array) -> pa.ListArray:
    """ASCII-lowercase Latin words and split off trailing punctuation to increase cache hits.

    For example, ``Word,`` becomes ``word`` and ``,``. Other words are not split.
    """
    stripped = pc.ascii_rtrim(words, string.punctuation)
    is_latin = pc.match_substring_regex(stripped, _LATIN_WORD)
    data, offsets = get_bytes_and_offsets(
        pc.if_else(is_latin, pc.ascii_lower(words), words)
    )
    part_offsets = np.repeat(offsets, 2)[:-1]
    part_offsets[1::2] += pc.binary_length(
        pc.if_else(is_latin, stripped, words)
    ).to_numpy()
    parts = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.arange(0, len(parts) + 1, 2), parts)
