"""Pre-tokenization: split texts into the units that byte-level BPE encodes independently.

Which characters count as letters and digits depends on the Unicode version, and the ``regex``
package adopts new versions sooner than the tokenizers used for model serving. To avoid
training-serving skew, characters unknown to those tokenizers are treated as neither.
"""

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

# All code points up to U+0377 have been assigned since Unicode 5.1.
_MAYBE_UNASSIGNED_PATTERN = r"[^\x{0}-\x{377}]"
_NONCHARACTER = chr(0xFFFF)


class PreTokenizer:
    """Splits text into the matches of a regex pattern, which must have no capturing groups."""

    def __init__(self, pattern: str) -> None:
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must have no capturing groups")

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each text. ``texts`` must not contain nulls."""
        strip_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), "").normalize_str

        def split_text(text: str, check_unassigned: bool) -> list[str]:
            unique_chars = "".join(set(text)) if check_unassigned else ""
            unassigned = set(unique_chars).difference(strip_unassigned(unique_chars))
            if not unassigned:
                return self._splitter.findall(text)
            masked = text.translate(dict.fromkeys(map(ord, unassigned), _NONCHARACTER))
            return [
                text[match.start() : match.end()]
                for match in self._splitter.finditer(masked)
            ]

        needs_check = pc.match_substring_regex(
            texts, _MAYBE_UNASSIGNED_PATTERN
        ).to_pylist()
        return pa.array(
            map(split_text, texts.to_pylist(), needs_check), pa.list_(pa.string())
        )
