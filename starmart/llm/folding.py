"""Normalization of obfuscated spellings, such as leetspeak ("1d10t") or Cyrillic homoglyphs, to a canonical form."""

import sys
import unicodedata

import numpy as np

from starmart.llm.arrays import to_code_points, runs

# Lowercase Cyrillic, Greek and phonetic homoglyphs of Latin letters. "l" is confusable with "I" and "1".
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏl",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Digits and symbols mapped to letters inside a word. At word boundaries only short runs are mapped, never "@" or "!".
_LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "$": "s",
    "@": "a",
    "!": "i",
}
_WORD_INTERNAL_SYMBOLS = "@!"
_MAX_EDGE_RUN_LENGTH = 2

_CODE_POINT_LIMIT = 0x20000
_INVISIBLE = 0
_SUBSTITUTE = 1
_END = ord("\n")
_SPACE = ord(" ")


class TextNormalizer:
    """Lowercases text, strips invisible characters and replaces homoglyphs and leetspeak. Accents are preserved."""

    def __init__(self) -> None:
        glyph_to_latin = {
            glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
        }
        self._table = np.arange(sys.maxunicode + 1, dtype="<u4")
        for code_point in range(_CODE_POINT_LIMIT):
            character = chr(code_point)
            base = (
                glyph_to_latin.get(character)
                or unicodedata.normalize("NFKC", character).lower()[0]
            )
            if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
                self._table[code_point] = _INVISIBLE
            else:
                self._table[code_point] = (
                    ord(glyph_to_latin.get(base, base)) if base.isalnum() else _SPACE
                )
        symbols = to_code_points("".join(_LEETSPEAK_SUBSTITUTIONS))
        self._as_itself, self._as_letter = (
            self._table[:128].copy(),
            self._table[:128].copy(),
        )
        self._as_letter[symbols] = to_code_points(
            "".join(_LEETSPEAK_SUBSTITUTIONS.values())
        )
        self._table[symbols] = _SUBSTITUTE

    def __call__(self, texts: list[str | None]) -> list[str]:
        """Return each text normalized, with a single space between words and at both ends."""
        texts = [unicodedata.normalize("NFC", text or "") for text in texts]
        code_points = to_code_points("".join(f" {text}  " for text in texts))
        normalized = self._table[code_points]
        normalized[np.cumsum([len(text) + 3 for text in texts], dtype=np.int64) - 1] = (
            _END
        )
        if not normalized.all():
            code_points = code_points[normalized != _INVISIBLE]
            normalized = normalized[normalized != _INVISIBLE]

        positions = np.flatnonzero(normalized == _SUBSTITUTE)
        starts, sizes = runs(positions - np.arange(len(positions)))
        neighbours = normalized[
            np.stack([positions[starts] - 1, positions[starts] + sizes])
        ]
        n_adjacent_letters = np.repeat((neighbours > ord("9")).sum(axis=0), sizes)
        symbols = code_points[positions]
        internal_only = np.isin(
            symbols, to_code_points(_WORD_INTERNAL_SYMBOLS)
        ) | np.repeat(sizes > _MAX_EDGE_RUN_LENGTH, sizes)
        should_replace = n_adjacent_letters > internal_only
        normalized[positions] = np.where(
            should_replace, self._as_letter[symbols], self._as_itself[symbols]
        )

        is_space = normalized == _SPACE
        collapsed = normalized[~(is_space & np.roll(is_space, 1))]
        return collapsed.tobytes().decode("utf-32-le").split("\n")[:-1]
