"""Wrappers that load ``tokenizers`` files and encode one pre-token at a time.

Special tokens, truncation and padding are disabled, and invalid UTF-8 is decoded as U+FFFD.
The wrappers are small enough to broadcast, so executors do not need a copy of the file.
"""

import os
from array import array
from collections.abc import Iterator, Sequence

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.tokens.pretokens import is_plain_word

# Limit the batch size because the library allocates a large object per input.
_INPUTS_PER_CALL = 512

# Byte-level vocabularies map these bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_REMAPPED_BYTES = {
    byte: 0x100 + i for i, byte in enumerate(sorted({*range(256)} - _PRINTABLE_BYTES))
}
_BYTE_ALPHABET = [_REMAPPED_BYTES.get(byte, byte) for byte in range(256)]

_PROBE_TEXT = "It's  3.14, they said.\n\n\tCafé one two\r\n".encode()


class WordTokenizer:
    """A tokenizer that discards whitespace, so each word can be tokenized independently."""

    def __init__(self, path: str) -> None:
        self._tokenizer = _load(path)
        by_word = [
            token
            for ids in _encode(self._tokenizer, _PROBE_TEXT.split())
            for token in ids
        ]
        if [by_word] != list(_encode(self._tokenizer, [_PROBE_TEXT])):
            raise ValueError(f"the tokenizer in {path} does not drop white space")

    def lengths(self, words: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each word."""
        return [len(ids) for ids in _encode(self._tokenizer, words)]


class ByteLevelTokenizer:
    """A tokenizer that splits text with the byte-level regex, without normalization."""

    def __init__(self, path: str) -> None:
        self._tokenizer = _load(path)
        pretok = self._tokenizer.pre_tokenizer
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            self._tokenizer.normalizer is not None
            or not (
                isinstance(pretok, ByteLevel)
                and pretok.use_regex
                and not pretok.add_prefix_space
            )
            or any(token.isalpha() or set(token) & set(" \t\r\n,.") for token in added)
        ):
            raise ValueError(f"the tokenizer in {path} is not a plain byte-level one")
        self.n_ids = self._tokenizer.get_vocab_size()

    def packed_ids(self, pretokens: Sequence[bytes]) -> Iterator[bytes]:
        """Yield the token ids of each pre-token, packed as 32-bit integers."""
        tokenize = self._tokenizer.model.tokenize
        for pretoken in pretokens:
            text = pretoken.decode(errors="replace")
            # Fast path: a plain word needs no pre-tokenization, so call the model directly.
            if is_plain_word(text):
                byte_level_text = pretoken.decode("latin-1").translate(_BYTE_ALPHABET)
                ids = [token.id for token in tokenize(byte_level_text)]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            yield array("I", ids).tobytes()


def _load(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: Sequence[bytes]) -> Iterator[list[int]]:
    # Disable tokenizer parallelism by default, since Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(texts), _INPUTS_PER_CALL):
        batch = texts[start : start + _INPUTS_PER_CALL]
        strings = [text.decode(errors="replace") for text in batch]
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False):
            yield encoding.ids
