"""Normalise and pre-tokenize text according to a ``tokenizers`` config file.

The configured rules are applied directly to text whose characters have been stable since Unicode
3.2. All other text falls back to the ``tokenizers`` library, whose Unicode tables may differ from
Python's.
"""

import re
import unicodedata
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level pre-tokenizers, used unless the config defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Python treats these four separators as whitespace, and lowercases capital sigma based on context.
_SPECIAL_CASE_CHARS = "\x1c\x1d\x1e\x1fΣ"
_PROBE_WORDS = ("It's", "  12", " o'clock,", " my", " dear", " \n!")


def build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves, and the rest use code points from U+0100 upwards.
    """
    non_printable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in non_printable}
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class PreTokenizer:
    """Splits texts into words that are then encoded independently."""

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._steps = [
            _build_normaliser(step) for step in _flatten_steps(config["normalizer"])
        ]
        self._pattern = regex.compile(
            _get_split_pattern(_flatten_steps(config["pre_tokenizer"]))
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._byte_of = build_char_to_byte_map()
        self._unsettled = _build_unstable_char_pattern()

        full_split, *word_splits = self(
            pa.array(["".join(_PROBE_WORDS), *_PROBE_WORDS])
        ).to_pylist()
        if full_split != sum(word_splits, []):
            raise ValueError("only a tokenizer that splits before spaces is supported")

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        raw_texts = normalised = texts.to_numpy(zero_copy_only=False)
        for step in self._steps:
            normalised = map(step, normalised)
        # Use tuples: unlike lists, tuples of strings are soon untracked by the garbage collector.
        words = list(map(tuple, map(self._pattern.findall, normalised)))
        needs_fallback = pc.match_substring_regex(texts, self._unsettled)
        for index in pc.indices_nonzero(needs_fallback).to_numpy():
            words[index] = self._by_library(raw_texts[index])
        return pa.array(words, pa.list_(pa.string()))

    def _by_library(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pre_tokens = self._splitter.pre_tokenize_str(text)
        return [bytes(map(self._byte_of.get, word)).decode() for word, _ in pre_tokens]


def _flatten_steps(config: dict | None) -> list[dict]:
    if config and config["type"] == "Sequence":
        return config.get("normalizers", config.get("pretokenizers"))
    return [config] if config else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(re.compile(r"\s\s+|[^\S ]").sub, " ")
    raise ValueError(f"the normaliser {step} is not supported")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as byte_level]:
            return (
                _BYTE_LEVEL_PATTERN if byte_level.get("use_regex", True) else "(?s).+"
            )
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError(f"the pre-tokenizer {steps} is not supported")


def _build_unstable_char_pattern() -> str:
    """Build a regex for characters new or changed since Unicode 3.2, or special-cased by Python."""
    old_category = unicodedata.ucd_3_2_0.category
    stable_mask = "".join(
        (
            "+"
            if old_category(c) == unicodedata.category(c) not in ("Cn", "Cs")
            and c not in _SPECIAL_CASE_CHARS
            else "-"
        )
        for c in map(chr, range(0x10000))
    )
    stable_ranges = (
        rf"\x{{{run.start():x}}}-\x{{{run.end() - 1:x}}}"
        for run in re.finditer(r"\++", stable_mask)
    )
    return f"[^{''.join(stable_ranges)}]"
