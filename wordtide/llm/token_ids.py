"""Encode texts as token ids using a `tokenizers` file, caching each distinct word's ids per Python worker."""

import re
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wordtide.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    split_on_whitespace,
)

# Cap the cache at about 60 MB. Workers see frequent words early, so those are cached before it fills up.
MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 32
_ID_BYTES = 4
_LATIN_1_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LATIN_1_LETTERS}]+)([!-&(-/:;?]*)")
_PROBE_TEXT = " The quick, BROWN fox's\tden:  Éléphant straße año!!\n12 a-b x.y naïve. İI é 漢字 🙂 "


class TokenEncoder:
    """Encodes arrays of texts to the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    If a probe text shows that the tokenizer drops whitespace and splits letters from punctuation, texts
    are encoded word by word and each word's ids are cached. Otherwise, texts are encoded whole.
    Broadcast the encoder so that each worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the little-endian 32-bit token ids of all non-null `texts`, and each text's offsets into them."""
        if not self._works_by_word:
            ids_per_text = [self._memo.tokenised(text) for text in texts.to_pylist()]
            return np.frombuffer(b"".join(ids_per_text), "<u4"), lengths_to_offsets(
                [len(ids) // _ID_BYTES for ids in ids_per_text]
            )
        words = split_on_whitespace(texts)
        ids_per_word = list(
            map(self._memo.__getitem__, words.distinct.to_numpy(zero_copy_only=False))
        )
        data, offsets = get_bytes_and_offsets(
            pa.array(ids_per_word, pa.large_binary()).take(words.index)
        )
        return data.view("<u4"), offsets[words.offsets] // _ID_BYTES

    @cached_property
    def _memo(self) -> "_WordMemo":
        return _WordMemo(Tokenizer.from_str(self._definition))

    @cached_property
    def _works_by_word(self) -> bool:
        return b"".join(
            self._memo[word] for word in _PROBE_TEXT.split()
        ) == self._memo.tokenised(_PROBE_TEXT)


class _WordMemo(dict):
    """Cache of packed token ids by word. Runs of Latin letters bypass costly normalisation and pre-tokenisation."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        letters = re.findall(f"[{_LATIN_1_LETTERS}]", "".join(map(chr, range(256))))
        self._spelling = {
            ord(letter): self._as_model_input(letter) for letter in letters
        }
        self._folds_case = all(
            self._spelling[ord(letter)] == self._spelling[ord(letter.lower())]
            for letter in letters
        )

    def __missing__(self, word: str) -> bytes:
        if not (word_match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            ids = self.tokenised(word)
        elif (
            letters := word_match[1].lower() if self._folds_case else word_match[1]
        ) != word:
            ids = self[letters] + self[word_match[2]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(word.translate(self._spelling))
                ]
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def tokenised(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _as_model_input(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
