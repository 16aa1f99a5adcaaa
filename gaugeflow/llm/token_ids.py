"""Token ids from the ``tokenizers`` library, with a per-word cache to avoid repeated encoding."""

import re
import string
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_MAX_CACHED_WORDS = 2**20
_MAX_WORD_BYTES = 32

# Latin letters do not combine with other letters, so they can be normalised one at a time.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250)))).replace("İ", "")
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LATIN_LETTERS}]++)([{re.escape(string.punctuation)}]*+)"
)

# Per-word encoding is assumed to be safe if it matches whole-text encoding on this sample.
_PROBE_TEXT = f" It's  a\ttest, isn't it?!\n\nYes: naïve 12.5% é. ΣΑΣ 世界\r\nEnd...\x0b\x0cx_ {_LATIN_LETTERS} "


class TokenEncoder(dict[bytes, bytes]):
    """Encodes text as little-endian token ids, in the smallest ``dtype`` that fits the vocabulary.

    The library spends most of its time on normalisation and pre-tokenization. If the tokenizer
    drops whitespace and splits letters from punctuation, this class keeps a bounded cache of ids
    per word and passes plain words directly to the underlying model. Otherwise it falls back to
    encoding whole texts.
    """

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        has_added_words = any(content[:1].isalpha() for content in added_tokens)
        self.works_on_words = not has_added_words and self._by_word(
            _PROBE_TEXT
        ) == self._whole(_PROBE_TEXT)

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of ``text``, without adding special tokens."""
        return self._by_word(text) if self.works_on_words else self._whole(text)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (word_match := _PLAIN_WORD_PATTERN.fullmatch(text)):
            ids = self._whole(text)
        elif punctuation_length := len(word_match[2]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            tokens = self._model.tokenize(text.translate(self._spelling))
            ids = self._packed([token.id for token in tokens])
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_WORD_BYTES:
            self[word] = ids
        return ids

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = letter if normalizer is None else normalizer.normalize_str(letter)
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    return TokenEncoder(definition)
