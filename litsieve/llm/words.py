"""Pre-tokenize text into the words that byte-level BPE encodes independently.

The letter and number categories change with each Unicode version, and regex engines support
different versions. Because token ids must match those of the `tokenizers` package, the character
classes are read from its regex engine and expanded into explicit code point ranges. Tasks need
only the resulting patterns.
"""

import re
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
from tokenizers import Regex, normalizers

from litsieve.llm.batches import find_runs

# The byte-level BPE word pattern, with placeholders for letters, numbers and whitespace.
_WORD_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Exclusive ends of the Basic Multilingual Plane (BMP) and of the planes with letters or numbers.
_BASIC_END, _LETTERS_END = 0x10000, 0x40000
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")


@dataclass(frozen=True)
class WordSplitter:
    """Split text using a BMP word pattern and separate patterns for non-BMP letters and numbers.

    Only character classes within the BMP are matched by table lookup, so each non-BMP character is
    replaced with a placeholder of the same class before the word pattern is applied.
    """

    word: re.Pattern
    far_letter: re.Pattern
    far_number: re.Pattern

    def __call__(self, text: str) -> list[str]:
        """Split `text` into words that concatenate back to the original text."""
        bmp_text, n_replaced = _NON_BMP_CHAR.subn(self._stand_in, text)
        words = self.word.findall(bmp_text)
        if not n_replaced:
            return words
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, words), initial=0))
        ]

    def _stand_in(self, match: re.Match) -> str:
        if self.far_letter.match(match[0]):
            return "x"
        return "0" if self.far_number.match(match[0]) else "!"


@cache
def word_splitter() -> WordSplitter:
    """Return a splitter that matches the installed `tokenizers` package on every code point."""
    bmp_classes = _build_char_classes(0, _BASIC_END)
    non_bmp_classes = _build_char_classes(_BASIC_END, _LETTERS_END)
    patterns = (
        _WORD_PATTERN.format(**bmp_classes),
        f"[{non_bmp_classes['L']}]",
        f"[{non_bmp_classes['N']}]",
    )
    return WordSplitter(*map(re.compile, patterns))


def _build_char_classes(start: int, end: int) -> dict[str, str]:
    """Return each character class's code points in [start, end) as regex ranges without brackets."""
    code_points = np.arange(start, end, dtype="<u4")
    is_surrogate = (code_points >= 0xD800) & (code_points <= 0xDFFF)
    characters = code_points[~is_surrogate].tobytes().decode("utf-32-le")
    return {
        name: _format_code_point_ranges(
            normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(characters)
        )
        for name, pattern in _CHAR_CLASSES.items()
    }


def _format_code_point_ranges(sorted_chars: str) -> str:
    code_points = np.frombuffer(sorted_chars.encode("utf-32-le"), "<u4")
    starts, lengths = find_runs(code_points - np.arange(len(code_points)))
    bounds = zip(code_points[starts], code_points[starts + lengths - 1])
    return "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in bounds)
