"""Deduplicate logged conversations by prefix and render them for training.

A service that logs the full conversation on every request produces many snapshots of it, each a turn or two
longer than the last. Every turn is assigned a rolling hash of the conversation up to that point. A conversation
whose final hash matches a prefix hash of a longer one is a snapshot, and is dropped with an anti-join.

Snapshot detection shuffles only digests; the text is not shuffled until rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from swipewatch.functions.arithmetic import floor_div, floor_to_multiple
from swipewatch.operators.skew import Groups
from swipewatch.operators.windows import (
    Frame,
    Max,
    Sum,
    count_rows,
    add_running_aggregates,
)
from swipewatch.sources.scratch import materialize

UNKNOWN_ROLE = "unknown"
_END_TURN_SENTINEL = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_PREFIX_KEY = ["position", "low", "high"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default), the role to train on, and the role that supplies prompts."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    prompt_role: str = "user"


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 512
) -> DataFrame:
    """Render the conversations in ``turns`` (conv_id, turn, role, text), dropping any that is a prefix of another.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns``, ``n_copies`` and ``n_parts``, the ``text``, and
    ``trained_spans``: the zero-based start and end code point offsets of each trained turn, including its closing
    delimiter. Identical conversations are deduplicated, keeping the smallest ID.

    To limit row and task size, a new part starts at the first prompt after every ``part_turns`` turns. This keeps
    a reply in the same part as its prompt, unless the exchange itself exceeds ``part_turns``.

    Conversations are compared by their ordered roles and full texts, not by turn number. Null text is treated as
    empty, a null role as ``unknown``, and a null turn sorts last. Duplicate rows count once; distinct rows sharing
    a turn number are all kept, ordered by SHA-256 digest. Rows with a null ``conv_id`` are dropped.
    """
    turns = _add_turn_digest(turns)
    prefixes = _compute_prefix_hashes(
        turns.withColumn("is_prompt", col("role") == template.prompt_role)
    )
    # Few turns overflow the first part. Materialize them so Spark knows whether they are small enough to broadcast.
    overflow = materialize(
        _assign_overflow_parts(prefixes.where(col("n_turns") > part_turns), part_turns)
    )
    last_part = coalesce("last_part", lit(0))
    last_parts = materialize(
        overflow.groupBy("conv_id").agg(F.max("part").alias("last_part"))
    )
    deduplicated = (
        _drop_prefix_conversations(prefixes)
        .join(last_parts, "conv_id", "left")
        .select(
            "conv_id",
            explode(sequence(lit(0), last_part)).alias("part"),
            col("position").alias("n_turns"),
            "n_copies",
            (last_part + 1).alias("n_parts"),
        )
    )
    turns_by_part = (
        turns.join(overflow, _TURN_KEY, "left")
        .fillna({"part": 0})
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_set(struct("turn", "digest", "role", "text"))).alias(
                "turns"
            )
        )
    )
    return turns_by_part.join(deduplicated, ["conv_id", "part"]).select(
        *deduplicated.columns,
        _render_turns("turns", template).alias("text"),
        _training_spans("turns", template).alias("trained_spans"),
    )


def _add_turn_digest(turns: DataFrame) -> DataFrame:
    cleaned = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_END_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    return cleaned.withColumn(
        "digest", sha2(concat_ws(":", length("role"), "role", "text"), 256)
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's one-based ``position``, ``n_turns``, and prefix hash (low, high).

    The prefix hash is a running sum of 128-bit hashes of each turn's digest and position. Unlike a chained hash, a
    sum supports partial aggregation, so a very large conversation can be distributed across tasks.
    """
    distinct_turns = materialize(turns.select(*_TURN_KEY, "is_prompt").distinct())
    conversations = Groups.of(distinct_turns, "conv_id", identity=_TURN_KEY)
    order_by = ["turn", "digest"]
    numbered = add_running_aggregates(
        distinct_turns,
        conversations,
        order_by,
        position=count_rows(),
        n_turns=count_rows(Frame.WHOLE),
    )

    def rolling_hash(digest_start: int) -> Sum:
        return Sum(
            xxhash64("position", substring("digest", digest_start, 32)).cast(
                "decimal(28, 0)"
            )
        )

    return materialize(
        add_running_aggregates(
            numbered,
            conversations,
            order_by,
            low=rolling_hash(1),
            high=rolling_hash(33),
        )
    )


def _assign_overflow_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` based on where its exchange starts, and return the turns beyond part 0."""
    conversations = Groups.of(turns, "conv_id", identity=_TURN_KEY)
    position = col("position")
    last_prompt = Max(when(col("is_prompt"), position), Frame.BEFORE)
    is_exchange_start = (position == 1) | (
        col("is_prompt") & ~col("last_prompt").eqNullSafe(position - 1)
    )
    with_last_prompt = add_running_aggregates(
        turns, conversations, ["position"], last_prompt=last_prompt
    )
    exchanges = add_running_aggregates(
        with_last_prompt,
        conversations,
        ["position"],
        opening=Max(when(is_exchange_start, position)),
    )
    part = floor_div(
        col("opening") + floor_to_multiple(position - col("opening"), part_turns) - 1,
        part_turns,
    )
    return exchanges.select(*_TURN_KEY, part.alias("part")).where("part > 0")


def _drop_prefix_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the last turn of each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join are deduplicated on the join key, so common hashes cause no skew.
    """
    is_last_turn = col("position") == col("n_turns")
    final_hashes = prefixes.where(is_last_turn).groupBy(*_PREFIX_KEY)
    final_hashes = final_hashes.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return final_hashes.join(
        prefixes.where(~is_last_turn).select(*_PREFIX_KEY).distinct(),
        _PREFIX_KEY,
        "left_anti",
    )


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    prefix, separator, suffix = map(
        lit, (template.before_role, template.before_text, template.after_text)
    )
    return array_join(
        transform(
            turns_col,
            lambda turn: concat(prefix, turn.role, separator, turn.text, suffix),
        ),
        "",
    )


def _training_spans(turns_col: str, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.length
            + len(template.before_role)
            + length(turn.role)
            + len(template.before_text)
        )
        end = start + length(turn.text) + len(template.after_text)
        extended_spans = concat(
            acc.spans, array(struct(start.alias("start"), end.alias("end")))
        )
        spans = when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return struct(end.alias("length"), spans.alias("spans"))

    initial = struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(turns_col, initial, accumulate_spans, lambda acc: acc.spans)
