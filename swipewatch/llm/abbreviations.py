"""Dictionary encoding of the most frequent words in a corpus, to reduce the shuffle size of phrases.

Input words must have A-Z lowercased. Each code is an uppercase letter followed by up to two other characters, so it
never collides with a word and needs no leading space. Other words are unchanged and the encoding is lossless: the
choice of abbreviated words affects only shuffle size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count, product
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipewatch.llm.words import TokenizedTexts, join_runs

_ABBREVIATION_SUFFIX_CHARS = ascii_lowercase + digits + punctuation


@dataclass(frozen=True)
class Abbreviations:
    """Lookup table mapping ``words`` to their abbreviation codes in ``short``."""

    words: pa.Array
    short: pa.Array

    @classmethod
    def of(cls, frequent_words: Iterable[str]) -> Abbreviations:
        """Assign codes in input order, shortest first, skipping words for which a code would save no space."""
        codes = (
            "".join(chars)
            for size in count()
            for chars in product(ascii_uppercase, *[_ABBREVIATION_SUFFIX_CHARS] * size)
        )
        code_by_word, next_code = {}, next(codes)
        for word in frequent_words:
            if len(word.encode()) >= len(next_code):
                code_by_word[word], next_code = next_code, next(codes)
        return cls(
            pa.array(list(code_by_word), pa.string()),
            pa.array(list(code_by_word.values()), pa.string()),
        )

    def shorten(self, words: pa.Array) -> pa.Array:
        """Replace each word with its code, leaving words without a code unchanged."""
        return pc.coalesce(self.short.take(pc.index_in(words, self.words)), words)

    def spell_out(self, phrases: pa.Array) -> pa.Array:
        """Decode phrases built with :func:`add_word_separators` into space-separated full words."""
        delimited = pc.replace_substring_regex(
            phrases.cast(pa.binary()), "[A-Z]", r" \0"
        )
        tokens = TokenizedTexts.split(delimited.to_pylist())
        decoded_vocab = pc.coalesce(
            self.words.take(pc.index_in(tokens.vocabulary, self.short)),
            tokens.vocabulary,
        )
        return join_runs(
            decoded_vocab.take(tokens.numbers),
            np.bincount(tokens.owners, minlength=len(phrases)),
            " ",
        )


NO_ABBREVIATIONS = Abbreviations.of([])


def add_word_separators(words: pa.Array) -> pa.Array:
    """Prefix unabbreviated words with a space so that encoded words can be concatenated directly."""
    is_abbreviation = pc.and_(
        pc.greater_equal(words, "A"), pc.less(words, chr(ord("Z") + 1))
    )
    return pc.if_else(
        is_abbreviation, words, pc.binary_join_element_wise("", words, " ")
    )
