"""Tokenize text into templates: words, with typed placeholders for numbers, names and units.

A token is a 64-bit integer. The low bits encode its kind, and the rest are a hash of its case-folded value.
Punctuation is dropped.
"""

import re
import unicodedata
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.words import WordCache, mix64, split_words

KIND_MASK = 7


class TokenKind(IntEnum):
    """Token categories. Pronouns vary with names, so they also become placeholders, but never template slots."""

    WORD = 0
    PRONOUN = 1
    NUMBER = 2
    UNIT = 3
    NAME = 4


_TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,:/]\d+)*|[$€£¥%°]")
_PRONOUNS = "he she they him her them his hers their"
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion"""
# Singular forms of currency, length, mass, volume, time and other units.
_UNITS = """$ € £ ¥ dollar euro pound yen cent mm cm m km millimeter centimeter meter kilometer millimetre centimetre
    metre kilometre inch foot ft yard mile mg g kg gram kilogram ton tonne ounce oz lb ml liter litre gallon cup pint
    second minute hour day week month year % percent ° degree mph kph watt volt"""
_IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
# Common sentence starters, which should not be classified as names when capitalised.
_SENTENCE_STARTERS = """a an the this that these those there it its i we you my our your if when while after before then now so
    and but or in on at by for from of to with each every all some how what which who why where is are was were do does
    did can will find compute calculate solve suppose let given"""

_LEXICON = {
    **{word: (TokenKind.WORD, word) for word in _SENTENCE_STARTERS.split()},
    **{word: (TokenKind.PRONOUN, word) for word in _PRONOUNS.split()},
    **{word: (TokenKind.NUMBER, word) for word in _NUMBER_WORDS.split()},
    **{
        form: (TokenKind.UNIT, unit)
        for unit in _UNITS.split()
        for form in (unit, f"{unit}s")
    },
    **{form: (TokenKind.UNIT, unit) for form, unit in _IRREGULAR_PLURALS.items()},
}
_PLACEHOLDERS = mix64(np.arange(KIND_MASK + 1, dtype=np.uint64), 0)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all tokens in order, and each text's offsets into it."""
    words, offsets = split_words(texts)
    token_lists = _memo()(words)
    return token_lists.flatten().to_numpy(), token_lists.offsets.to_numpy()[offsets]


def literal_values(tokens: np.ndarray) -> np.ndarray:
    """Return the case-insensitive value hash of each token."""
    return tokens >> np.uint64(KIND_MASK.bit_length())


def canonical_values(tokens: np.ndarray) -> np.ndarray:
    """Return the value hash for plain words and the kind's placeholder for all other tokens."""
    kinds = token_kinds(tokens)
    return np.where(
        kinds == TokenKind.WORD, literal_values(tokens), _PLACEHOLDERS[kinds]
    )


def token_kinds(tokens: np.ndarray) -> np.ndarray:
    """Return the ``TokenKind`` of each token."""
    return tokens.astype(np.uint8) & KIND_MASK


@cache
def _memo() -> WordCache:
    return WordCache(_tokenize_words)


def _tokenize_words(words: pa.Array) -> pa.Array:
    tokens, offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        tokens += map(
            _encode_token, _TOKEN.findall(unicodedata.normalize("NFKC", word))
        )
        offsets.append(len(tokens))
    return pa.ListArray.from_arrays(offsets, pa.array(tokens, pa.uint64()))


def _encode_token(piece: str) -> int:
    value = piece.casefold()
    if value in _LEXICON:
        kind, value = _LEXICON[value]
    else:
        kind = (
            TokenKind.NAME
            if piece[0].isupper()
            else TokenKind.NUMBER if piece[0].isdigit() else TokenKind.WORD
        )
    return xxhash.xxh3_64_intdigest(value) & ~KIND_MASK | kind
