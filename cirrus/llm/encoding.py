"""Token ids of whole texts, with the encodings of repeated pre-tokens kept at hand."""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Sequence
from typing import TypeVar

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""Characters with Unicode's White_Space property, as a character class."""

PRE_TOKEN = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
"""A run of text with at most one space before it, or white space."""

KEPT = 600_000
"""Encoded pieces that a worker keeps at hand."""

LONGEST_KEPT = 64

Value = TypeVar("Value")


def pre_tokens(text: str) -> list[str]:
    """Pieces of a text that encode on their own as they do within it.

    Where no space stands beside another, cutting before each space gives such pieces too,
    and is faster than the pattern.
    """
    if "  " in text or "\0" in text or text.endswith(" "):
        return PRE_TOKEN.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def packed(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def is_latin(text: str) -> bool:
    """Whether a text holds only printable Latin-1 characters, spaces and line ends.

    NFC changes none of them, and their lower case does not depend on their neighbours.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return text.replace("\n", " ").isprintable()


def byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write the UTF-8 bytes of each Latin-1 character beyond ASCII: a
    printable byte as the character of its number, the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    letter = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return {c: "".join(letter[b] for b in chr(c).encode()) for c in range(128, 256)}


class _WordIds(dict):
    """Packed ids of words that need no normalising, from the tokenizer's model alone."""

    def __init__(self, model):
        super().__init__()
        self.model, self.letters = model, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT:
            self.clear()
        self[word] = ids = packed([x.id for x in self.model.tokenize(word if word.isascii() else word.translate(self.letters))])
        return ids


def latin_pattern(pattern: str) -> re.Pattern:
    """A pattern with the Unicode classes of letters and numbers, for Latin-1 text only. Python's own
    engine takes it then, which is several times as fast."""
    for kind in "LN":
        members = "".join(re.escape(c) for c in map(chr, range(256)) if unicodedata.category(c).startswith(kind))
        pattern = pattern.replace(f"\\p{{{kind}}}", members)
    return re.compile(pattern)


def latin_words(definition: str) -> Callable[[str], list[str]] | None:
    """How the tokenizer cuts Latin text (see `is_latin`) into words, or None if it isn't one that
    lower-cases text and keeps only what its split pattern matches, never white space.

    Its Unicode normalising changes nothing else in such text and takes most of the time.
    """
    rules = json.loads(definition)
    normalizers = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
    steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    if normalizers != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = steps
    if split["behavior"] != "Removed" or not split["invert"] or to_bytes["use_regex"] or to_bytes["add_prefix_space"]:
        return None
    if rules["normalizer"]["normalizers"][1] != {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
        return None
    pattern = latin_pattern(split["pattern"]["Regex"])
    return None if pattern.search(" \n") else lambda text: pattern.findall(text.lower())


class PreTokenCache(dict):
    """Maps a pre-token to a value made from its packed token ids, encoding it at first sight."""

    def __init__(self, definition: str, value: Callable[[bytes], Value]):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.words = latin_words(definition)
        self.ids = _WordIds(self.tokenizer.model)
        self.special = special_texts(definition)
        self.value = value

    def encode(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, text: str) -> Value:
        if self.words and is_latin(text):
            found = self.value(b"".join(map(self.ids.__getitem__, self.words(text))))
        else:
            found = self.value(self.encode(text))
        if len(text) <= LONGEST_KEPT:
            if len(self) >= KEPT:
                self.clear()
            self[text] = found
        return found

    def whole(self, text: str) -> bytes:
        """The packed ids of a text, for a cache that keeps ids."""
        if whole_text_needed(text, self.special):
            return self.encode(text)
        if self.words and is_latin(text):
            return b"".join(map(self.ids.__getitem__, self.words(text)))
        return b"".join(map(self.__getitem__, pre_tokens(text)))


def load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def special_texts(definition: str) -> list[str]:
    """Strings that the tokenizer takes for special tokens wherever they stand in a text."""
    return [x["content"] for x in json.loads(definition)["added_tokens"]]


def whole_text_needed(text: str, special: list[str]) -> bool:
    """Whether the text must be encoded in one piece: white space before a special string isn't
    split as it is before a word."""
    return any(x in text for x in special)


_kept: dict[tuple[str, str], PreTokenCache] = {}


def worker_cache(definition: str, kind: str, value: Callable[[bytes], Value]) -> PreTokenCache:
    """The cache of this `kind` of values that the worker process keeps from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest(), kind
    if key not in _kept:
        _kept.clear()
        _kept[key] = PreTokenCache(definition, value)
    return _kept[key]
