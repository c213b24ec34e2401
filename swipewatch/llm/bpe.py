"""Streaming byte-pair encoding (BPE) and decoding.

The encoder accepts text in arbitrarily split chunks and emits tokens once further input cannot change them. Between
chunks it buffers roughly one lookahead window of bytes, regardless of text or word length. The decoder accepts
chunks of token IDs and buffers the bytes of at most one incomplete character.

Token IDs are *packed* into a binary value as little-endian uint32, the layout that training loaders memory-map.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length
from tokenizers import Tokenizer

from swipewatch.llm.batches import map_bytes, to_utf8_bytes
from swipewatch.llm.merges import ID_DTYPE, MergeList, bytes_to_unicode, concatenate

# Large chunks are more efficient because repeated words are encoded only once per chunk.
CHUNK_BYTES = 8 << 20
# Non-whitespace runs longer than this are encoded incrementally.
SHORT_RUN_BYTES = 1_024

# Normalisers and pre-tokenizer pattern of the only supported tokenizer configuration.
_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin letters and common punctuation are stable across Unicode versions; other characters may not be.
_UNCOMMON = re.compile(
    "[^\x00-\N{LATIN SMALL LETTER LONG S}\N{HYPHEN}-\N{HYPHENATION POINT}]"
)
_HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)
# Texts in a stream are delimited by a byte that is invalid in UTF-8, which maps to a sentinel ID no token uses.
_TEXT_END = b"\xff"
_TEXT_END_ID = b"\xff" * ID_DTYPE.itemsize


class Vocabulary:
    """A parsed tokenizer file for lower-casing byte-level BPE with an end-of-word suffix."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        model = config["model"]
        normalisers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        patterns = [
            step.get("pattern")
            for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        ]
        self.suffix = model.get("end_of_word_suffix")
        if (
            not self.suffix
            or normalisers != _NORMALISERS
            or patterns != [{"Regex": _WORD_PATTERN}, None]
        ):
            raise ValueError(
                "only lower-casing byte-level BPE with word ends is supported"
            )
        merge_pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.merges = MergeList(model["vocab"], merge_pairs, self.suffix)
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = {
            token_id: token
            for token, token_id in {**model["vocab"], **self.special}.items()
        }
        self.narrowest_id = np.min_scalar_type(max(self.tokens)).newbyteorder("<")
        alternatives = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternatives or '(?!)'})")
        self._words = regex.compile(_WORD_PATTERN)
        tokenizer = Tokenizer.from_str(description)
        self._own_normaliser = tokenizer.normalizer
        self._own_splitter = tokenizer.pre_tokenizer[0]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a tokenizer file on the driver, which ships the vocabulary to the tasks."""
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    def normalise(self, text: str) -> str:
        """Apply NFC and lower-case the text, using the tokenizer's own Unicode tables for uncommon characters."""
        return (
            self._own_normaliser.normalize_str(text)
            if _UNCOMMON.search(text)
            else text.lower()
        )

    def words(self, normalised: str) -> list[str]:
        """Pre-tokenize normalised text into words. Merges never cross word boundaries."""
        if _UNCOMMON.search(normalised):
            return [word for word, _ in self._own_splitter.pre_tokenize_str(normalised)]
        return self._words.findall(normalised)


class StreamEncoder:
    """Incrementally encode UTF-8 bytes as packed token IDs. Reusable after :meth:`finish`.

    ASCII whitespace finalises all preceding tokens. Short whitespace-delimited runs are deduplicated and encoded
    as a batch; long runs are streamed through a :class:`RunEncoder`.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tail = b""
        self._long_run: RunEncoder | None = None

    def feed(self, chunk: bytes) -> bytes:
        """Consume a chunk and return the token IDs it finalises."""
        return self._advance(_replace_text_terminators(chunk))

    def finish(self) -> bytes:
        """Flush buffered input and return the remaining token IDs."""
        return self._advance(b" ")

    def encode_all(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a batch of texts as a single stream and return the packed token IDs of each."""
        stream = b"".join(
            b"%b %b " % (_replace_text_terminators(text), _TEXT_END) for text in texts
        )
        return b"".join(map(self._advance, _iter_chunks(stream))).split(_TEXT_END_ID)[
            :-1
        ]

    def _advance(self, chunk: bytes) -> bytes:
        runs = pc.ascii_split_whitespace(
            pa.array([self._tail + chunk]).view(pa.string())
        ).values.view(pa.binary())
        runs, self._tail, packed = runs[:-1], runs[-1].as_py(), b""
        if self._long_run and len(runs):
            packed, runs, self._long_run = (
                self._long_run.feed(runs[0].as_py(), last=True),
                runs[1:],
                None,
            )
        dict_encoded = runs.dictionary_encode()
        packed += concatenate(
            self._encode(dict_encoded.dictionary.to_pylist()).take(dict_encoded.indices)
        )
        if len(self._tail) > SHORT_RUN_BYTES:
            self._long_run = self._long_run or RunEncoder(self._vocabulary)
            packed += self._long_run.feed(self._tail[:-1], last=False)
            self._tail = self._tail[-1:]
        return packed

    def _encode(self, runs: Sequence[bytes]) -> pa.BinaryArray:
        vocabulary = self._vocabulary
        words = []
        offsets = [0]
        pre_encoded = [None] * len(runs)
        for i, run in enumerate(runs):
            text = run.decode(errors="replace")
            if run == _TEXT_END:
                pre_encoded[i] = _TEXT_END_ID
            elif len(run) > SHORT_RUN_BYTES or vocabulary.special_pattern.search(text):
                pre_encoded[i] = RunEncoder(vocabulary).feed(run, last=True)
            else:
                words += (
                    [text.lower()]
                    if run.isalpha()
                    else vocabulary.words(vocabulary.normalise(text))
                )
            offsets.append(len(words))
        dict_encoded = pa.array(words, pa.binary()).dictionary_encode()
        ids_by_run = pa.ListArray.from_arrays(
            offsets,
            vocabulary.merges.whole(dict_encoded.dictionary).take(dict_encoded.indices),
        )
        return pc.coalesce(
            pa.array(pre_encoded, pa.binary()), pc.binary_join(ids_by_run, b"")
        )


class RunEncoder:
    """Encode a run of any length in five stages, each buffering only what later input could change.

    The stages buffer an incomplete character, a possible special-token prefix, a character that may still take
    combining marks, the tail of an incomplete word, and the merge lookahead. Only a contiguous sequence of
    combining marks is buffered in full, because Unicode composition requires it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._raw = ""
        self._unsplit = ""
        self._unmerged = b""

    def feed(self, chunk: bytes, last: bool) -> bytes:
        """Consume a chunk and return the token IDs it finalises. If ``last`` is set, flush all remaining IDs."""
        special_ids = self._vocabulary.special
        *segments, tail = self._vocabulary.special_pattern.split(
            self._raw + self._characters.decode(chunk, last)
        )
        packed = [
            self._split(text, last=True)
            + special_ids[token].to_bytes(ID_DTYPE.itemsize, "little")
            for text, token in zip(segments[::2], segments[1::2])
        ]
        boundary = (
            len(tail)
            if last
            else _find_composition_boundary(
                tail, len(tail) - max(map(len, special_ids), default=1)
            )
        )
        self._raw = tail[boundary:]
        return b"".join([*packed, self._split(tail[:boundary], last)])

    def _split(self, raw_text: str, last: bool) -> bytes:
        text = self._unsplit + self._vocabulary.normalise(raw_text)
        words, partial_word, self._unsplit = self._vocabulary.words(text), "", ""
        if words and not last and text.endswith(words[-1]):
            word = words.pop()
            if len(word) == 1 and words[-1:] == ["'"] and text[-2] == "'":
                word = words.pop() + word
            # Three characters cover any contraction and identify the character class of the partial word.
            partial_word, self._unsplit = word[:-3], word[-3:]
        return self._merge([word.encode() for word in words], partial_word.encode())

    def _merge(self, words: list[bytes], partial_word: bytes) -> bytes:
        merges = self._vocabulary.merges
        if words:
            words[0], self._unmerged = self._unmerged + words[0], b""
        splits = [merges.stable(word) for word in words]
        suffix_ids = merges.whole(
            pa.array([remainder for _, remainder in splits], pa.binary())
        ).to_pylist()
        partial_ids, self._unmerged = merges.stable(self._unmerged + partial_word)
        return b"".join(
            [
                *(prefix + suffix for (prefix, _), suffix in zip(splits, suffix_ids)),
                partial_ids,
            ]
        )


class StreamDecoder:
    """Incrementally decode packed token IDs to text, skipping unknown IDs. Reusable after :meth:`finish`.

    By default, restores each word's bytes and joins the words with spaces. If ``spelled`` is set, joins the raw
    vocabulary tokens with spaces instead, matching a tokenizer that has no decoder.
    """

    def __init__(self, vocabulary: Vocabulary, spelled: bool = False) -> None:
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(bytes_to_unicode())
        }
        id_to_bytes = [b""] * (max(vocabulary.tokens) + 2)
        for token_id, token in vocabulary.tokens.items():
            if spelled or token in vocabulary.special:
                id_to_bytes[token_id] = f"{token} ".encode()
            else:
                stem = token.removesuffix(vocabulary.suffix)
                id_to_bytes[token_id] = stem.translate(unicode_to_byte).encode(
                    "latin-1"
                ) + b" " * (stem != token)
        self._bytes = pa.array(id_to_bytes)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._space = ""

    def feed(self, packed: bytes) -> str:
        """Consume packed token IDs and return the characters they complete."""
        data = concatenate(
            self._bytes.take(
                np.frombuffer(packed, ID_DTYPE).clip(max=len(self._bytes) - 1)
            )
        )
        text = self._space + self._characters.decode(data)
        self._space = " " * text.endswith(" ")
        return text.removesuffix(" ")

    def finish(self) -> str:
        """Flush the decoder, returning a replacement character if the input ended mid-character."""
        text, self._space = self._space + self._characters.decode(b"", final=True), ""
        return text.removesuffix(" ")

    def decode_all(self, sequences: Sequence[bytes]) -> list[str]:
        """Decode a batch of packed token ID sequences."""
        return [
            "".join([*map(self.feed, _iter_chunks(packed)), self.finish()])
            for packed in sequences
        ]


def encode(text: Column | str, vocabulary: Vocabulary, narrow: bool = False) -> Column:
    """Encode a text column as packed token IDs. Null or blank text produces an empty sequence.

    Special tokens are never added, but any in the text map to their IDs. Invalid UTF-8 is read as U+FFFD.
    If ``narrow`` is set, IDs use the vocabulary's ``narrowest_id`` dtype, which reduces shuffle size.
    """
    encoder = StreamEncoder(vocabulary)

    def encode_narrow(texts: Sequence[bytes]) -> list[bytes]:
        return [
            repack_token_ids(ids, ID_DTYPE, vocabulary.narrowest_id)
            for ids in encoder.encode_all(texts)
        ]

    return map_bytes(
        to_utf8_bytes(text),
        "binary",
        encode_narrow if narrow else encoder.encode_all,
        CHUNK_BYTES,
    )


def decode(
    packed: Column | str, vocabulary: Vocabulary, spelled: bool = False
) -> Column:
    """Decode packed token IDs with :class:`StreamDecoder`. Null or empty input produces an empty string."""
    return map_bytes(
        coalesce(packed, lit(b"")),
        "string",
        StreamDecoder(vocabulary, spelled).decode_all,
    )


def token_count(packed: Column | str, id_dtype: np.dtype = ID_DTYPE) -> Column:
    """Return the number of token IDs in each packed value."""
    return (octet_length(packed) / id_dtype.itemsize).cast("long")


def repack_token_ids(
    packed: bytes, source_dtype: np.dtype, target_dtype: np.dtype
) -> bytes:
    """Cast packed token IDs from ``source_dtype`` to ``target_dtype``."""
    return np.frombuffer(packed, source_dtype).astype(target_dtype).tobytes()


def _replace_text_terminators(data: bytes) -> bytes:
    """Replace ``_TEXT_END`` with another invalid UTF-8 byte so that it is not read as a delimiter."""
    return data.replace(_TEXT_END, b"\xfe")


def _iter_chunks(data: bytes) -> Iterator[bytes]:
    return (
        data[offset : offset + CHUNK_BYTES]
        for offset in range(0, len(data), CHUNK_BYTES)
    )


def _find_composition_boundary(text: str, max_index: int) -> int:
    """Return the last index up to ``max_index`` that Unicode composition and reordering cannot cross, or 0."""
    for i in range(max_index, 0, -1):
        if (
            not unicodedata.category(text[i]).startswith("M")
            and ord(text[i]) not in _HANGUL_VOWELS_AND_FINALS
        ):
            return i
    return 0
