"""Text encoding with a Hugging Face ``tokenizers`` tokenizer."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.words import WordCache, lengths_to_offsets, split_words

_WORDS_PER_CALL = 512
# Normalizers that process each whitespace-delimited word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Puts each kind of whitespace between each pair of character classes to check that the pre-tokenizer drops it all.
_PROBE_TEXT = "".join(map("".join, product("a1.'é", [*" \t\n\v\f\r", "  "], "s1.'é")))


class Encoder:
    """Encode texts as token ids, without adding special tokens, truncating or padding.

    If the tokenizer drops whitespace, a text's ids are the concatenation of its words' ids. In that case
    each distinct word is tokenized once and cached, which is about ten times as fast.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            WordCache(self._encode_words)
            if self._is_wordwise(json.loads(definition))
            else None
        )

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._memo is None:
            ids = [np.array(self._ids(text), np.int32) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        words, offsets = split_words(texts)
        ids_per_word = self._memo(words)
        return (
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[offsets],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], [np.zeros(0, np.int64)]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)), pa.array(ids, pa.int32())
        )

    def _is_wordwise(self, definition: dict) -> bool:
        return (
            all(
                step in _WORDWISE_NORMALIZERS
                for step in _flatten_normalizers(definition["normalizer"])
            )
            and not any(
                character.isspace()
                for token in definition["added_tokens"]
                for character in token["content"]
            )
            and self._ids(_PROBE_TEXT)
            == list(chain.from_iterable(map(self._ids, _PROBE_TEXT.split())))
        )


def _flatten_normalizers(normalizer: dict | None) -> Iterator[dict]:
    if normalizer and normalizer["type"] == "Sequence":
        yield from chain.from_iterable(
            map(_flatten_normalizers, normalizer["normalizers"])
        )
    elif normalizer:
        yield normalizer


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, cached per process so a worker's tasks share its word cache."""
    return Encoder(definition)
