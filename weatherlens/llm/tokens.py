"""Token ids of whole texts from a tokenizer file, computed once per distinct word.

Byte-level BPE tokenizers never merge across the space in front of a word. A
text therefore splits at spaces into units whose ids simply follow each
other, a unit splits into pieces by the tokenizer's own pattern, and merging
works on one piece at a time. Most units and pieces repeat, so each worker
process remembers what it has met.
"""

from __future__ import annotations

import json
import re
import struct
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Entries that a memory of a worker process gathers before it lets go of those not met lately, and the longest string kept.
MEMORY_ENTRIES = 300_000
MEMORY_CHARS = 48

# The characters that tokenizer patterns call white space. Python's split()
# also parts at \x1c-\x1f, which those patterns treat as symbols.
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_TOUCHING_SPACE = re.compile(r" \s|\s ")
# Strings of these characters are their own normal form, and every Unicode version classes them alike.
_SETTLED = re.compile("[\t\n\r -~\xa1-ɏ]*")
# The split pattern that byte-level tokenizers use when their file names none.
_BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Memory(dict):
    """Key to its result, worked out on first use.

    A full memory becomes the `earlier` one, from which keys come back when they are met again. So frequent
    keys stay, and at most twice `MEMORY_ENTRIES` are held.
    """

    def __init__(self, work: Callable):
        super().__init__()
        self.work = work
        self.earlier: dict = {}

    def __missing__(self, key: str):
        found = self.earlier.get(key)
        if found is None:
            found = self.work(key)
        if len(key) <= MEMORY_CHARS:
            if len(self) >= MEMORY_ENTRIES:
                self.earlier = dict(self)
                self.clear()
            self[key] = found
        return found


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, with truncation and padding off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _require_supported(path: str, described: dict, patterns: list[str]) -> None:
    """Refuse tokenizers that don't split texts at spaces and by one pattern, or whose special tokens do more than stand for themselves."""
    odd = [t["content"] for t in described["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] or re.search(r"\s", t["content"])]
    kinds = set(re.findall(r'"type": "(\w+)"', json.dumps(described["pre_tokenizer"])))
    if odd or len(patterns) > 1 or not {"ByteLevel"} <= kinds <= {"ByteLevel", "Split", "Sequence"}:
        raise ValueError(f"{path}: unsupported {'special tokens ' + ', '.join(odd) if odd else 'way of splitting texts'}")


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, as the tokenizers library does in one call.

    `encode_piece` gives the ids of one pre-split piece spelt in the byte
    alphabet; the default is the library's own merging.
    """

    def __init__(self, path: str, encode_piece: Callable[[str], list[int]] | None = None):
        with open(path, encoding="utf-8") as source:
            described = json.load(source)
        self.tokenizer = load_tokenizer(path)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.special_starts = {token[0] for token in self.special}
        text = json.dumps(described["normalizer"])
        self.lowers = "Lowercase" in text
        patterns = re.findall(r'"Regex": ("(?:[^"\\]|\\.)*")', json.dumps(described["pre_tokenizer"]))
        _require_supported(path, described, patterns)
        self.pattern = regex.compile(json.loads(patterns[0]) if patterns else _BYTE_LEVEL_PATTERN)
        self.bytes = "".join(character for _, character in sorted(byte_alphabet().items()))
        model = self.tokenizer.model
        piece_ids = encode_piece or (lambda piece: [token.id for token in model.tokenize(piece)])
        self.pieces = Memory(lambda piece: _packed(piece_ids(piece)))
        self.ignores_space = not self._encode_unit(" ")
        self.plain = Memory(self._encode_unit)
        self.spaced = Memory(lambda unit: self._encode_unit(" " + unit))

    def _split(self, text: str) -> list[str]:
        """Pieces of a short string in the byte alphabet."""
        if text.isascii() and text.isprintable():  # of these characters only the space is spelt otherwise
            pieces = self.pattern.findall(text.lower() if self.lowers else text)
            return [piece.replace(" ", self.bytes[32]) for piece in pieces] if " " in text else pieces
        if _SETTLED.fullmatch(text):
            pieces = self.pattern.findall(text.lower() if self.lowers else text)
            return [charmap_decode(piece.encode(), "strict", self.bytes)[0] for piece in pieces]
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_unit(self, unit: str) -> bytes:
        ids: list[bytes] = []
        for part in [unit] if self.special_starts.isdisjoint(unit) else self.special_split.split(unit):
            if part in self.special:
                ids.append(_packed([self.special[part]]))
            elif part:
                pieces = self._split(part)
                # A unit of one piece is remembered as a unit, so the piece needs no entry of its own.
                ids += map(self.pieces.__getitem__, pieces) if len(pieces) > 1 else [self.pieces.get(piece) or self.pieces.work(piece) for piece in pieces]
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; null and empty texts have none."""
        if not text:
            return b""
        if self.ignores_space:
            units = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
            return b"".join(map(self.plain.__getitem__, units))
        units = _LONE_SPACE.split(text) if _TOUCHING_SPACE.search(text) else text.split(" ")
        return self.plain[units[0]] + b"".join(map(self.spaced.__getitem__, units[1:]))


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)
