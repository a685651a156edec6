"""BPE pre-tokenization: special token handling, normalization and word splitting.

Both supported patterns split wherever the character class changes, so a whole batch of texts can
be split with a few vectorized comparisons. The character tables are derived from the `tokenizers`
library, whose Unicode version may differ from Python's.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from txnflow.llm.ragged import RaggedArray, lengths_to_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that both patterns split off together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Settings of a tokenizer that lowercases words and drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_SURROGATES = range(0xD800, 0xE000)


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts into the words within which BPE merges are applied.

    Without a `lower_case` table, splitting is lossless and words keep their leading space. With
    one, text is NFC-normalized and lowercased, whitespace is dropped and each digit is a separate
    word. A special token is always a separate word.
    """

    specials: tuple[str, ...]
    classes: np.ndarray
    lower_case: np.ndarray | None

    @classmethod
    def for_settings(cls, settings: dict) -> WordSplitter:
        """Build a splitter from `tokenizer.json` settings. Raise ValueError if unsupported."""
        added = settings["added_tokens"]
        flags = "single_word", "lstrip", "rstrip", "normalized"
        if any(
            any(map(token.get, flags)) or len(token["content"].split()) > 1
            for token in added
        ):
            raise ValueError(
                "added tokens must be single words that are matched literally"
            )
        specials = tuple(
            sorted((token["content"] for token in added), key=len, reverse=True)
        )

        pre_tokenizer = settings["pre_tokenizer"] or {}
        *preceding, last = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        if last.get("type") == "ByteLevel" and not last["add_prefix_space"]:
            patterns = [
                (s.get("pattern"), s.get("behavior"), s.get("invert"))
                for s in preceding
            ]
            if last["use_regex"] and not patterns and not settings["normalizer"]:
                return cls(specials, _character_classes(), None)
            if (
                not last["use_regex"]
                and patterns == [({"Regex": WORD_PATTERN}, "Removed", True)]
                and (settings["normalizer"] or {}).get("normalizers")
                == WORD_NORMALIZERS
            ):
                return cls(specials, _character_classes(), _lower_case_table())
        raise ValueError("unsupported normalizer or pre-tokenizer")

    def split(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the words as code points, and the word offsets of each text.

        Nulls are treated as empty. Spark does not validate UTF-8, so invalid bytes become U+FFFD.
        """
        data = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        decoded = [text.decode(errors="replace") for text in data]
        parts, first_parts, is_special = self._around_specials(decoded)
        if self.lower_case is not None:
            parts = [
                p if special else _normalize_unicode(p)
                for p, special in zip(parts, is_special)
            ]
        boundaries = lengths_to_offsets(
            np.fromiter(map(len, parts), np.int64, len(parts))
        )
        cased_points = to_code_points("".join(parts))
        points = (
            cased_points
            if self.lower_case is None
            else self.lower_case.take(cased_points)
        )
        classes = self.classes.take(points)

        starts = self._starts(points, classes, boundaries)
        for part in np.flatnonzero(is_special):
            token = slice(boundaries[part], boundaries[part + 1])
            starts[token.start + 1 : token.stop] = False
            if self.lower_case is not None:
                points[token], classes[token] = cased_points[token], OTHER

        if self.lower_case is None:
            offsets = np.flatnonzero(starts)
            return RaggedArray(points, offsets), np.searchsorted(
                offsets, boundaries[first_parts]
            )
        non_space = classes != SPACE
        first_words = np.searchsorted(
            np.flatnonzero(starts[:-1] & non_space), boundaries[first_parts]
        )
        offsets = np.flatnonzero(np.append(starts[:-1][non_space], True))
        return RaggedArray(points[non_space], offsets), first_words

    def _around_specials(
        self, texts: list[str]
    ) -> tuple[list[str], np.ndarray, list[bool]]:
        pattern = re.compile(f"({'|'.join(map(re.escape, self.specials))})")
        split_texts = [
            (
                pattern.split(text)
                if any(token in text for token in self.specials)
                else [text]
            )
            for text in texts
        ]
        return (
            [part for parts in split_texts for part in parts],
            lengths_to_offsets(
                np.fromiter(map(len, split_texts), np.int64, len(split_texts))
            ),
            [i % 2 == 1 for parts in split_texts for i in range(len(parts))],
        )

    def _starts(
        self, points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts plus the end position. Words never cross `boundaries`."""
        is_boundary = np.zeros(len(points) + 1, bool)
        is_boundary[boundaries] = True
        starts = is_boundary.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]

        if self.lower_case is None:
            # Split off the last character of a whitespace run. A space joins the next word.
            last_space = (
                (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
            )
            starts[:-2] |= last_space
            starts[1:-1] &= ~(last_space & (points[:-1] == ord(" ")))
        else:
            starts[:-1] |= classes == NUMBER

        apostrophes = np.flatnonzero((points == ord("'")) & starts[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[points[matches + offset] == ord(letter)]
            starts[matches + 1] = False
            starts[matches + 1 + len(suffix)] = True
        return starts


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_utf8(words: RaggedArray) -> RaggedArray:
    """Encode each row of code points as UTF-8 bytes."""
    data = np.frombuffer(words.values.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return RaggedArray(data, byte_offsets[words.offsets])


def _normalize_unicode(text: str) -> str:
    if not unicodedata.is_normalized("NFC", text):
        text = normalizers.NFC().normalize_str(text)
    # Only U+0130 lowercases to two code points, which the lookup table cannot represent.
    return text.replace("İ", "i\u0307")


def _all_characters() -> str:
    points = np.delete(np.arange(sys.maxunicode + 1, dtype=np.uint32), _SURROGATES)
    return points.tobytes().decode("utf-32-le")


def _characters_in(character_class: str, characters: str) -> str:
    return normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        characters
    )


def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    classified = _characters_in(r"\p{L}\p{N}\s", _all_characters())
    for code, character_class in (
        (LETTER, r"\p{L}"),
        (NUMBER, r"\p{N}"),
        (SPACE, r"\s"),
    ):
        classes[to_code_points(_characters_in(character_class, classified))] = code
    return classes


def _lower_case_table() -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = _all_characters().replace("İ", "")
    table[to_code_points(characters)] = to_code_points(
        normalizers.Lowercase().normalize_str(characters)
    )
    return table
