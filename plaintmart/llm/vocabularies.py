"""Wrappers for public tokenizers, with caching so that each worker encodes a frequent word only once.

A vocabulary holds the contents of its tokenizer file, so only the machine that submits the job needs the file.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from plaintmart.llm.arrays import TokenizedTexts, to_binary_array, flatten_bytes
from plaintmart.llm.word_memory import WordTokenCache

# Per-worker cache size, enough for about a million words.
CACHE_BYTES = 48 * 1024 * 1024

# The pre-tokenization pattern that byte-level vocabularies apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Punctuation to split on. Excludes the characters used in special tokens such as <|endoftext|>.
_SPLIT_PUNCTUATION = "".join(char for char in string.punctuation if char not in "<|>_")

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class Vocabulary(ABC):
    """A tokenizer with a bounded cache of encoded words. Caching never affects the results."""

    def __init__(self, content: bytes, memory_bytes: int = CACHE_BYTES):
        self._content = content
        self._memory = WordTokenCache(memory_bytes)

    def encode_words(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the token ids and each text's offsets into them."""
        token_ids, offsets = self._memory.recall(words.vocabulary, self._encode).take(
            words.ids
        )
        return token_ids, offsets[words.bounds]

    @cached_property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask of the byte-fallback token ids, used for characters missing from the vocabulary."""
        return np.array(self._fallback_flags(), bool)

    @abstractmethod
    def _encode(self, words: list[str]) -> Iterable[Sequence[int]]: ...

    @abstractmethod
    def _fallback_flags(self) -> list[bool]: ...


class SentencePieceVocabulary(Vocabulary):
    """A vocabulary backed by a ``sentencepiece`` model."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _encode(self, words: list[str]) -> Iterable[Sequence[int]]:
        return self._model.encode(words, num_threads=1) if words else []

    def _fallback_flags(self) -> list[bool]:
        return [
            self._model.is_byte(token) or self._model.is_unknown(token)
            for token in range(len(self._model))
        ]


class TiktokenVocabulary(Vocabulary):
    """A vocabulary backed by a ``tiktoken`` rank file. Words are encoded with a leading space."""

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def _encode(self, words: list[str]) -> Iterable[Sequence[int]]:
        return (self._encoding.encode_ordinary(f" {word}") for word in words)

    def _fallback_flags(self) -> list[bool]:
        return [
            "�" in self._encoding.decode([token])
            for token in range(self._encoding.n_vocab)
        ]


class HuggingFaceVocabulary(Vocabulary):
    """A vocabulary backed by a ``tokenizers`` file. It can also encode whole texts, exactly as that library does."""

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, without adding special tokens. Nulls are treated as empty."""
        data, offsets = flatten_bytes(texts)
        split_mask = (
            _find_byte_level_splits(data)
            if self._splits_by_byte_level_pattern
            else np.zeros(len(data) + 1, bool)
        )
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return self.encode_words(
            TokenizedTexts.numbered(
                to_binary_array(data, split_offsets),
                np.searchsorted(split_offsets, offsets),
            )
        )

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_by_byte_level_pattern(self) -> bool:
        config = json.loads(self._content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(map(_is_split_safe, config["added_tokens"]))
        )

    def _encode(self, words: list[str]) -> Iterable[Sequence[int]]:
        model_tokenize = self._tokenizer.model.tokenize
        is_byte_level = self._splits_by_byte_level_pattern
        for word in words:
            if is_byte_level and word.removeprefix(" ").isalpha():
                # The pattern never splits an alphabetic word, and calling the model directly is three times as fast.
                byte_level_word, _ = codecs.charmap_decode(
                    word.encode(), "strict", _BYTE_TO_UNICODE
                )
                yield [token.id for token in model_tokenize(byte_level_word)]
            else:
                yield self._tokenizer.encode_batch_fast(
                    [word], add_special_tokens=False
                )[0].ids

    def _fallback_flags(self) -> list[bool]:
        return [
            "�" in self._tokenizer.decode([token])
            for token in range(self._tokenizer.get_vocab_size())
        ]


_VOCABULARY_BY_SUFFIX = {
    ".model": SentencePieceVocabulary,
    ".tiktoken": TiktokenVocabulary,
    ".json": HuggingFaceVocabulary,
}


def load_vocabulary(path: str | Path, memory_bytes: int = CACHE_BYTES) -> Vocabulary:
    """Read a ``.model``, ``.tiktoken`` or ``.json`` tokenizer file."""
    path = Path(path)
    if path.suffix not in _VOCABULARY_BY_SUFFIX:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(_VOCABULARY_BY_SUFFIX)}, unlike {path}."
        )
    return _VOCABULARY_BY_SUFFIX[path.suffix](path.read_bytes(), memory_bytes)


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 offsets where ``BYTE_LEVEL_PATTERN`` splits regardless of the wider context.

    Splits occur before a space or line feed that follows a visible character, after such a line feed if an
    uppercase letter follows, and before punctuation that follows an ASCII letter.
    """
    previous, following = data[:-1], data[1:]
    after_visible_char = (previous > 0x20) & (previous < 0x7F)
    # Non-ASCII whitespace only uses the lead bytes 0xC2 (two bytes) and 0xE1 to 0xE3 (three bytes).
    after_visible_char[1:] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    after_visible_char[2:] |= (data[:-3] == 0xE0) | (
        (data[:-3] > 0xE3) & (data[:-3] < 0xF0)
    )
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = after_visible_char & (
        (following == ord(" ")) | (following == ord("\n"))
    )
    split_mask[1:-1] |= _byte_mask(previous, string.ascii_letters) & _byte_mask(
        following, _SPLIT_PUNCTUATION
    )
    split_mask[1:-1] |= (
        split_mask[:-2]
        & (previous == ord("\n"))
        & (following >= ord("A"))
        & (following <= ord("Z"))
    )
    return split_mask


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in characters for byte in range(256))),
        bool,
    )


def _is_split_safe(added_token: dict) -> bool:
    """Return whether an added token matches the same way before and after the text is split."""
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    content = added_token["content"]
    return (
        not is_context_sensitive
        and not content.isalpha()
        and set(f" \n{_SPLIT_PUNCTUATION}").isdisjoint(content)
    )
