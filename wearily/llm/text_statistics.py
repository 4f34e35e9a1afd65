"""Exact, vectorized character, word and line counts over full texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearily.llm.arrow_texts import parent_indices, get_bytes_and_offsets

# Must be a power of two because windows are encoded by prefix doubling.
REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3

# Maps each character statistic to the ASCII characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!",
    "n_stops": ".?",
    "n_breaks": "\n",
    "n_spaces": " \t\n\v\f\r",
}


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute character, word and line counts for each text. Texts must not be null."""
    return (
        _count_characters(texts)
        | _count_words(texts)
        | {"n_dup_lines": _count_repeated_lines(texts)}
    )


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    histograms = np.zeros((len(texts), 256), np.int64)
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        histograms[row] = np.bincount(data[start:end], minlength=256)
    counts = {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in CHARACTER_CLASSES.items()
    }
    continuation_bytes = histograms[:, 0x80:0xC0].sum(axis=1)
    return counts | {
        "word_chars": np.diff(offsets) - continuation_bytes - counts["n_spaces"]
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    lengths = pc.binary_length(words.flatten()).to_numpy()
    text_indices, codes = _dictionary_encode_per_text(words, lengths > 0)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts))

    return {
        "n_words": np.bincount(text_indices, minlength=len(texts)),
        "n_short_words": count_per_text(lengths[lengths > 0] <= SHORT_WORD_BYTES),
        "n_distinct_words": count_per_text(_is_first_occurrence(codes)),
        "n_repeat_words": count_per_text(_in_repeated_window(codes)),
    }


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_indices, codes = _dictionary_encode_per_text(lines, has_word)
    return np.bincount(text_indices[~_is_first_occurrence(codes)], minlength=len(texts))


def _dictionary_encode_per_text(
    pieces: pa.ListArray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary code of each piece selected by ``mask``.

    Two pieces share a code only if they are equal and belong to the same text.
    """
    text_indices = parent_indices(pc.list_value_length(pieces).to_numpy())[mask]
    return text_indices, _names(
        text_indices * len(mask) + _names(pieces.flatten())[mask]
    )


def _names(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as zero-based codes in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window of ``REPEAT_WINDOW`` words.

    Codes are not shared between texts, so a window that crosses a text boundary never repeats.
    """
    window_codes, span = word_codes, 1
    while span < REPEAT_WINDOW:
        window_codes = _names(
            window_codes[:-span] * len(word_codes) + window_codes[span:]
        )
        span *= 2
    starts = np.flatnonzero(np.bincount(window_codes)[window_codes] > 1)
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
