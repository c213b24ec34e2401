"""Test that the streaming encoder and decoder match the tokenizers library regardless of chunk boundaries."""

import os
import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swipewatch.llm import jobs
from swipewatch.llm.bpe import (
    SHORT_RUN_BYTES,
    RunEncoder,
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
)
from swipewatch.llm.merges import (
    ID_DTYPE,
    MergeList,
    bytes_to_unicode,
    compute_lookahead_bytes,
)
from tests.llm.samples import prose, read, to_sorted_tuples, write_corpus

FRAGMENTS = [
    *"aaerlsvt'' \n!<|1²ÉΣİß語😀",
    *"\x00\x1c\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}\N{COMBINING CEDILLA}",
    *"\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG KIYEOK}",
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext| 're 'll the tion".split(),
]
texts = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_DTYPE
    ).tobytes()


def cut(data, chunk_size):
    return [
        data[offset : offset + chunk_size] for offset in range(0, len(data), chunk_size)
    ]


def make_merge_list(merges):
    tokens = [
        byte + suffix for suffix in ("", "</w>") for byte in bytes_to_unicode()
    ] + ["".join(pair) for pair in merges]
    return MergeList(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "</w>"
    )


@settings(max_examples=150, deadline=None)
@given(texts, st.integers(1, 9))
def test_encoding_is_independent_of_chunk_boundaries(
    vocabulary, tokenizer, text, chunk_size
):
    text += "-" * 20
    stream_encoder = StreamEncoder(vocabulary)
    run_encoder = RunEncoder(vocabulary)
    chunks = cut(text.encode(), chunk_size)
    assert b"".join(
        [*map(stream_encoder.feed, chunks), stream_encoder.finish()]
    ) == encode_to_bytes(tokenizer, text)
    assert b"".join(
        [
            *(run_encoder.feed(chunk, False) for chunk in chunks),
            run_encoder.feed(b"", True),
        ]
    ) == encode_to_bytes(tokenizer, text)


def test_encoding_matches_library_across_unicode_scripts(vocabulary, tokenizer):
    code_points = [
        *range(0x250),
        *range(0x2000, 0x2070),
        *range(0x250, 0xD800, 11),
        *range(0xE000, 0x32000, 53),
    ]
    text = " ".join(
        f"a{chr(code_point)}b!{chr(code_point)}" for code_point in code_points
    )
    assert StreamEncoder(vocabulary).encode_all([text.encode()]) == [
        encode_to_bytes(tokenizer, text)
    ]


def test_invalid_utf8_does_not_affect_adjacent_texts(vocabulary, tokenizer):
    malformed = [b"a \xff b", b"", b"\xe8\xaa", b"\x9e"]
    expected = [
        encode_to_bytes(tokenizer, text.decode(errors="replace")) for text in malformed
    ]
    assert StreamEncoder(vocabulary).encode_all(malformed) == expected


@pytest.mark.parametrize("alphabet", ["a", "acgt", "etaoinshr", "語言é", "!'-"])
def test_long_word_is_encoded_with_bounded_buffering(vocabulary, tokenizer, alphabet):
    word = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = StreamEncoder(vocabulary)
    decoder = StreamDecoder(vocabulary)
    ids = []
    buffered_bytes = 0
    for chunk in cut(word.encode(), 2_500):
        ids.append(encoder.feed(chunk))
        buffered_bytes += len(chunk) - len(decoder.feed(ids[-1]).encode())
        assert buffered_bytes < SHORT_RUN_BYTES + 2 * vocabulary.merges.lookahead
    assert b"".join(ids) + encoder.finish() == encode_to_bytes(tokenizer, word)


def test_lookahead_covers_longest_merge_chain():
    merges = list(pairwise("abcdef"))
    assert compute_lookahead_bytes(merges) == 2
    assert compute_lookahead_bytes(merges[::-1]) == 6
    shorter, longer = (
        make_merge_list(merges[::-1])
        .whole(pa.array([b"abcde.", b"abcdef."]))
        .to_pylist()
    )
    assert shorter[:4] != longer[:4]


@pytest.mark.parametrize("seed", range(8))
def test_stable_tokens_are_unchanged_by_further_input(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 7:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    merge_list = make_merge_list(merges)
    for _ in range(10):
        prefix = bytes(rng.choices(b"ab", k=90))
        stable_ids, remainder = merge_list.stable(prefix)
        suffixes = [
            bytes(suffix)
            for length in range(5)
            for suffix in product(b"ab", repeat=length)
        ]
        resumed, single_pass = (
            merge_list.whole(pa.array([start + suffix for suffix in suffixes]))
            for start in (remainder, prefix)
        )
        assert (
            stable_ids
            and [stable_ids + ids for ids in resumed.to_pylist()]
            == single_pass.to_pylist()
        )


def test_rejects_unsupported_files_and_merge_lists():
    with pytest.raises(ValueError, match="before one of its parts"):
        compute_lookahead_bytes([("ab", "c"), ("a", "b")])
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_incremental_decoding_restores_split_characters(vocabulary, tokenizer):
    text = "naïve 𓀀𓀁 語言 <|endoftext|> done"
    decoder = StreamDecoder(vocabulary)
    assert (
        "".join(
            [
                *map(decoder.feed, cut(encode_to_bytes(tokenizer, text), 4)),
                decoder.finish(),
            ]
        )
        == text
    )
    truncated_ids = encode_to_bytes(tokenizer, "𓀀")[:4]
    unknown_id = (10**6).to_bytes(4, "little")
    assert decoder.decode_all([truncated_ids, unknown_id, b""]) == [
        "\N{REPLACEMENT CHARACTER}",
        "",
        "",
    ]


def test_job_matches_library(spark, small_dir, tmp_path, tokenizer):
    edge_cases = [
        None,
        "",
        " \n",
        "It's <|endoftext|>É",
        prose("ol", 50_000, 0),
        "x" * 300_000,
    ]
    documents = read(small_dir, "documents") + [
        (-n, text, None) for n, text in enumerate(edge_cases, 1)
    ]
    documents += [(None, "a", None)] * 2
    expected = []
    for doc_id, text, _ in documents:
        ids = encode_to_bytes(tokenizer, text or "")
        decoded = tokenizer.decode(
            np.frombuffer(ids, ID_DTYPE).tolist(), skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        jobs.encode_and_decode(spark, write_corpus(tmp_path, documents=documents))
    ) == to_sorted_tuples(expected)
