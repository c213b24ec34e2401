"""Test chat formatting and the deduplication of snapshots that prefix other conversations. All turns are synthetic."""

import random

import duckdb
import pytest

from swipewatch.llm import jobs
from swipewatch.llm.chat import ChatTemplate, format_conversations
from tests.llm.samples import table, to_sorted_tuples, write_corpus

MINIMAL_TEMPLATE = ChatTemplate("[", ":", "]", trained_role="bot")


def log(conv_id, texts, first_turn=0):
    return [
        (conv_id, first_turn + n, ("user", "bot")[n % 2], text)
        for n, text in enumerate(texts)
    ]


def test_keeps_only_maximal_conversations(spark):
    turns = (
        log(1, "a")
        + log(2, "ab", first_turn=7)
        + log(4, "abc")
        + log(3, "abc")
        + log(5, "abd")
        + log(6, "cba")
    )
    turns += [(7, 0, "bot", "a"), (None, 0, "user", "lost"), turns[0]]
    turns += [(8, None, "user", "last"), (8, 5, None, "😀"), (8, 6, "bot", None)]
    actual = format_conversations(
        table(spark, "conversations", turns), MINIMAL_TEMPLATE
    )
    assert to_sorted_tuples(
        actual.select("conv_id", "n_turns", "n_copies", "text")
    ) == [
        (3, 3, 2, "[user:a][bot:b][user:c]"),
        (5, 3, 1, "[user:a][bot:b][user:d]"),
        (6, 3, 1, "[user:c][bot:b][user:a]"),
        (7, 1, 1, "[bot:a]"),
        (8, 3, 1, "[unknown:😀][bot:][user:last]"),
    ]


def test_splits_long_conversation_and_preserves_trained_spans(spark, tiny_slices):
    texts = [f"😀{n}" for n in range(250)]
    turns = table(
        spark, "conversations", log(1, texts[:249]) + log(2, texts) + log(3, texts[:2])
    )
    parts = sorted(
        format_conversations(turns, MINIMAL_TEMPLATE, part_turns=100).collect()
    )
    assert [row[:3] for row in parts] == [(2, part, 250) for part in range(3)]
    assert "".join(row.text for row in parts) == "".join(
        f"[{role}:{text}]" for *_, role, text in log(2, texts)
    )
    assert [
        row.text[start:end] for row in parts for start, end in row.trained_spans
    ] == [f"{t}]" for t in texts[1::2]]


def test_splits_at_exchange_boundaries_unless_exchange_is_too_long(spark):
    roles = {
        1: "system user bot user bot tool bot user user bot",
        2: "user" + " bot" * 9,
    }
    turns = [
        (conv_id, n, role, "")
        for conv_id, names in roles.items()
        for n, role in enumerate(names.split())
    ]
    actual = format_conversations(
        table(spark, "conversations", turns),
        ChatTemplate("", "", " ", "bot"),
        part_turns=4,
    )
    assert to_sorted_tuples(actual.select("conv_id", "part", "n_parts", "text")) == [
        (1, 0, 2, "system user bot user bot tool bot "),
        (1, 1, 2, "user user bot "),
        (2, 0, 3, "user bot bot bot "),
        (2, 1, 3, "bot bot bot bot "),
        (2, 2, 3, "bot bot "),
    ]


def test_job_matches_pairwise_comparison(spark, tmp_path):
    rng = random.Random(1)
    chats = {
        n: [
            (rng.choice(["user", "assistant"]), rng.choice("aé"))
            for _ in range(n % 5 + 1)
        ]
        for n in range(150)
    }
    turns = [
        (conv_id, 3 * n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    expected = []
    for conv_id, chat in chats.items():
        prefix_matches = [
            other_id
            for other_id, other_chat in chats.items()
            if other_chat[: len(chat)] == chat
        ]
        if conv_id == prefix_matches[0] and all(
            chats[other_id] == chat for other_id in prefix_matches
        ):
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in chat
            )
            expected.append(
                (
                    conv_id,
                    0,
                    len(chat),
                    len(prefix_matches),
                    1,
                    text,
                    12 * text.count("assistant"),
                )
            )
    assert (
        to_sorted_tuples(
            jobs.format_chats(spark, write_corpus(tmp_path, conversations=turns))
        )
        == expected
    )


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_sql_prefix_comparison(spark, medium_dir, tmp_path, odd):
    rng = random.Random(0)
    turns = [
        (
            conv_id,
            rng.choice([n, n, n, 0, None]),
            rng.choice(["user", "assistant", None]),
            rng.choice(["é", "", None]),
        )
        for conv_id in range(300)
        for n in range(rng.randint(1, 4))
    ]
    turns += turns[::7] + log(-1, map(str, range(600))) + log(-2, ["long " * 200_000])
    data_dir = write_corpus(tmp_path, conversations=turns) if odd else medium_dir
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/conversations.parquet").create_view(
            "conversations"
        )
        assert to_sorted_tuples(jobs.format_chats(spark, data_dir)) == to_sorted_tuples(
            conn.sql(jobs.MAXIMAL_CHATS_SQL).fetchall()
        )


def test_plan_shuffles_texts_once_and_has_no_python_udfs(spark, small_dir):
    plan = (
        jobs.format_chats(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Cartesian"))
    assert plan.count("Exchange hashpartitioning(conv_id") == 1
