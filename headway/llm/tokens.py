"""Tokenizer files and exact, word-cached encoding.

A tokenizer file is read once, by the driver, and travels to the tasks as bytes, so
executors need no copy of it. ``.json`` files belong to the ``tokenizers`` library,
``.model`` files to ``sentencepiece``. Texts are encoded as the library does by default,
without added special tokens, truncation or padding.

Most time in a tokenizer goes into merging the same words again and again. Where the
file's own split pattern never joins characters across a space, the words between spaces
are encoded once by the library and looked up afterwards; the result is the library's.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass

# Words remembered per Python worker; a full cache is emptied and filled anew.
CACHED_WORDS = 700_000
# Letters that normalising leaves alone, but for their case.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


@dataclass(frozen=True)
class TokenizerFile:
    name: str
    data: bytes

    @property
    def digest(self) -> str:
        """SHA-256 of the file: counts and ids are only comparable under the same one."""
        return hashlib.sha256(self.data).hexdigest()


def read_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Read a tokenizer file from ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return TokenizerFile(name, f.read())


def word_prefix(config: dict) -> str | None:
    """What stands before a word that is encoded apart from its text; None if words can't be.

    Two kinds of split are safe. A byte-level pattern keeps a single space with the word
    after it, so the word is encoded with its space. A pattern that keeps only matches and
    can't match white space treats each word as if it stood alone.
    """
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in config.get("added_tokens", [])):
        return None
    normalizer, split = config.get("normalizer"), config.get("pre_tokenizer") or {}
    if split.get("type") == "ByteLevel":
        return " " if split.get("use_regex") and not split["add_prefix_space"] and not normalizer else None
    steps = (normalizer or {}).get("normalizers", [normalizer] if normalizer else [])
    by_word = all(s["type"] in ("NFC", "Lowercase") or s["type"] == "Replace" and s["pattern"] == {"Regex": "\\s+"} for s in steps)
    first, *rest = split.get("pretokenizers", [{}])
    pattern = first.get("pattern", {}).get("Regex", " ")
    kept_only = first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]
    no_space = not any(x in pattern.replace("[^\\s", "") for x in (" ", "\\s", "(?", "."))
    plain = all(s["type"] == "ByteLevel" and not s["use_regex"] and not s["add_prefix_space"] for s in rest)
    return "" if by_word and kept_only and no_space and plain else None


def letters_alone(tokenizer, config: dict) -> Callable[[str], list[int]] | None:
    """Encodes a lower-case word of Latin letters by the tokenizer's model alone.

    None if the tokenizer doesn't lower-case its text, or might cut such a word or join it
    to the punctuation after it. ``config`` is one for which words stand alone.
    """
    from tokenizers import pre_tokenizers

    split, *rest = config["pre_tokenizer"].get("pretokenizers", [{}])
    before, letters, _ = split.get("pattern", {}).get("Regex", "").partition("|[\\p{L}]+|")
    lowers = '"Lowercase"' in json.dumps(config.get("normalizer"))
    named = any(t["content"][:1].isalpha() for t in config.get("added_tokens", []))
    if not letters or not rest or not lowers or named or not all(re.fullmatch("'[a-z]+", x) for x in before.split("|")):
        return None
    by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    written = {c: by_byte.pre_tokenize_str(chr(c))[0][0] for c in range(ord("a"), 256) if LATIN.match(chr(c))}
    model = tokenizer.model
    return lambda word: [t.id for t in model.tokenize(word.translate(written))]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _NotAlone(Exception):
    """The text has a run of white space that the tokenizer sees as a whole."""


class _Letters(dict):
    """Packed ids by lower-case word of Latin letters, filled on demand."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = packed(self.encode(word))
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class _Words(dict):
    """Packed ids by word, filled on demand.

    A comma or full stop after letters, and a single line break between words, are always
    tokens apart in the splits that :func:`word_prefix` allows, so such words are put
    together from parts that are known more often. ``bare`` has words with no space before.
    With ``letters``, the letters that a word begins with are such a part too.
    """

    def __init__(self, encode, prefix: str, bare: _Words | None = None, letters: _Letters | None = None):
        super().__init__()
        self.encode, self.prefix, self.letters = encode, prefix, letters
        self.bare = self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if self.prefix and (not word or word[0].isspace()):
            raise _NotAlone
        before, line, after = word.partition("\n")
        start = None if self.letters is None else LATIN.match(word)
        if start and start.end() == len(word):
            ids = self.letters[word.lower()]
        elif start and word[start.end()] in string.punctuation:
            ids = self.letters[start[0].lower()] + self[word[start.end() :]]
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            ids = self[word[:-1]] + self.bare[word[-1]]
        elif before and after and not before[-1].isspace() and not after[0].isspace():
            ids = self[before] + self.bare[line] + self.bare[after]
        else:
            ids = self.encode(self.prefix + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, file: TokenizerFile):
        prefix = None
        if file.name.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self._ids = SentencePieceProcessor(model_proto=file.data).encode
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(file.data.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
            config = json.loads(file.data)
            prefix = word_prefix(config)
        self._words = None
        if prefix == "":
            letters = letters_alone(tokenizer, config)
            self._words = _Words(self._whole, "", letters=letters and _Letters(letters))
        elif prefix:
            self._words = _Words(self._whole, prefix, _Words(self._whole, ""))

    def _whole(self, text: str) -> bytes:
        return packed(self._ids(text))

    def encode(self, text: str) -> bytes:
        if self._words is not None:
            first, *words = text.split(" ")
            try:
                return self._words.bare[first] + b"".join(map(self._words.__getitem__, words))
            except _NotAlone:
                pass
        return self._whole(text)


_encoders: dict[str, Encoder] = {}


def encoder(file: TokenizerFile) -> Encoder:
    """The worker's encoder for a file; it and its word cache serve all tasks of the worker."""
    if file.digest not in _encoders:
        _encoders.clear()
        _encoders[file.digest] = Encoder(file)
    return _encoders[file.digest]
