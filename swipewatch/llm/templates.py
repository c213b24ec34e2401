"""Main-text extraction by inferring each host's page template (Arasu and Garcia-Molina 2003).

Tokens that a template emits together occur equally often on every page, so each host's tokens are grouped into
equivalence classes by occurrence vector (their count on each page). The template consists of the large, frequent
classes that are ordered and properly nested. It stores each slot's mean prose length to select the article slot.

No task loads all of a host's pages. Each occurrence vector is reduced to a sum of hashes using partial
aggregation within each partition, and only the small templates are joined back to the pages.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline_outer,
    octet_length,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)

from swipewatch.llm.article import extract_article_text, count_prose_chars_by_slot
from swipewatch.llm.batches import map_bytes, to_utf8_bytes
from swipewatch.llm.markup import Block, Page
from swipewatch.llm.url_filter import extract_host
from swipewatch.operators.skew import Groups, salted_left_join
from swipewatch.sources.scratch import materialize

_PAGES_PER_BATCH = 256
_OCCURRENCES_SCHEMA = "content long, tokens array<struct<token: long, owner: long, n: int, position: int, prose: long>>"


class Template:
    """The equivalence classes of one host, outermost first, each with its tokens in page order."""

    def __init__(self, template_json: str | None) -> None:
        self.classes = json.loads(template_json or "[]")
        self._class_of = {
            member["token"]: i
            for i, eq_class in enumerate(self.classes)
            for member in eq_class["members"]
        }

    def match(self, page: Page) -> tuple[list[Block], dict[int, float]]:
        """Match valid classes to a page. Return the unmatched blocks and each matched token's mean prose length.

        A valid class is ordered (its tokens always appear as complete instances in the same order) and properly
        nested (each instance lies within one slot of the enclosing classes). Its tokens then subdivide that slot.
        """
        positions_by_class = defaultdict(list)
        for position, token in enumerate(page.tokens):
            if token in self._class_of:
                positions_by_class[self._class_of[token]].append(position)
        matched = bytearray(len(page.tokens))
        mean_prose = {}
        for class_index, positions in sorted(positions_by_class.items()):
            members = self.classes[class_index]["members"]
            token_order = [member["token"] for member in members]
            instances = [
                positions[i : i + len(token_order)]
                for i in range(0, len(positions), len(token_order))
            ]
            is_ordered = all(
                [page.tokens[position] for position in instance] == token_order
                for instance in instances
            )
            if is_ordered and all(
                matched.find(1, instance[0], instance[-1]) < 0 for instance in instances
            ):
                for position in positions:
                    matched[position] = 1
                mean_prose.update(
                    (member["token"], member["prose"]) for member in members
                )
        return [
            block for block in page.blocks if not matched[block.position]
        ], mean_prose

    def main_text(self, html: bytes) -> str:
        """Extract the article text from a page's HTML."""
        page = Page(html)
        return extract_article_text(page, *self.match(page))


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.1
) -> DataFrame:
    """Infer a JSON ``template`` for each ``host`` from all rows of ``pages`` (url, html).

    A class must appear on at least ``min_pages`` pages and ``min_page_fraction`` of its host's pages, which limits
    a template to ``1 / min_page_fraction`` times the token count of an average page. A text token belongs to a class
    only if its enclosing element does, so a passage quoted by many articles is still treated as content, as is text
    shared only by duplicates of one article. Pages without a host have no template.
    """
    parsed = map_bytes(
        to_utf8_bytes("html"),
        _OCCURRENCES_SCHEMA,
        lambda batch: [_extract_token_occurrences(html) for html in batch],
    )
    occurrences = (
        pages.select(
            extract_host("url").alias("host"),
            xxhash64("url", "html").alias("page"),
            parsed.alias("parsed"),
        )
        .where(col("host") != "")
        .select("host", "page", "parsed.content", inline_outer("parsed.tokens"))
    )
    token_stats = occurrences.groupBy("host", "token", "owner").agg(
        F.sum(xxhash64("page", "n").cast("decimal(28, 0)")).alias("vector"),
        count("*").alias("support"),
        F.sum("n").alias("total"),
        F.sum("position").alias("position"),
        F.round(avg("prose"), 1).alias("prose"),
        (F.min("content") != F.max("content")).alias("varied"),
    )
    tokens = materialize(
        token_stats.where(col("varied") & (col("support") >= min_pages))
    )
    page_counts = tokens.groupBy("host").agg(F.max("support").alias("n_pages"))
    frequent = salted_left_join(
        tokens, page_counts, Groups.of(tokens, "host", identity=["token"])
    )
    frequent = frequent.where(col("support") >= min_page_fraction * col("n_pages"))

    members = col("members")
    classes = (
        frequent.groupBy("host", "vector", "support", "total")
        .agg(
            sort_array(
                collect_list(struct("position", "token", "owner", "prose"))
            ).alias("members")
        )
        .withColumn("outsiders", array_except(members.owner, members.token))
        .withColumn(
            "members",
            F.filter(
                members, lambda member: ~array_contains("outsiders", member.owner)
            ),
        )
        .withColumn(
            "members",
            transform(members, lambda member: member.dropFields("position", "owner")),
        )
        .where(size(members) > 1)
    )
    # Sort outermost first: an enclosing class appears on more pages, or fewer times on the same pages.
    sorted_classes = sort_array(
        collect_list(struct((-col("support")).alias("rank"), "total", members))
    )
    return classes.groupBy("host").agg(to_json(sorted_classes).alias("template"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from the full ``html`` of each row of ``pages``.

    The text is the content of the article slot, including links and lists. It excludes scripts, template boilerplate
    and anything marked up as a menu, footer, sidebar, ad, form or reader comment. Character references are decoded,
    and words and blocks are joined with single spaces. If a host has no template, extraction uses the page alone.
    Null or empty HTML produces empty text, page length is unlimited, and duplicate rows are preserved.

    Templates are broadcast if they total at most ``max_broadcast_bytes``; otherwise a salted join on host is used.
    """
    templates = materialize(templates.select("host", "template"))
    with_host = pages.select(
        "page_id",
        "url",
        to_utf8_bytes("html").alias("html"),
        extract_host("url").alias("host"),
    )
    template_bytes = (
        templates.agg(F.sum(octet_length("host") + octet_length("template"))).first()[0]
        or 0
    )
    if template_bytes <= max_broadcast_bytes:
        joined = with_host.join(broadcast(templates), "host", "left")
    else:
        joined = salted_left_join(
            with_host, templates, Groups.of(with_host, "host", identity=["page_id"])
        )

    @arrow_udf("string")
    def main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, template_batch in batches:
            for offset in range(0, len(html_batch), _PAGES_PER_BATCH):
                raw_templates = template_batch.slice(
                    offset, _PAGES_PER_BATCH
                ).to_pylist()
                parsed = {raw: Template(raw) for raw in set(raw_templates)}
                texts = [
                    parsed[raw].main_text(html.as_py())
                    for raw, html in zip(raw_templates, html_batch[offset:])
                ]
                yield pa.array(texts, pa.string())

    return joined.select("page_id", "url", main_text("html", "template").alias("text"))


def _extract_token_occurrences(
    html: bytes,
) -> tuple[int, list[tuple[int, int, int, int, int]]]:
    """Return a hash of the page's prose and each distinct token's element, count, first position and prose length."""
    page = Page(html)
    owners = {page.tokens[block.position]: block.owner.token for block in page.blocks}
    prose_chars = Counter()
    for slot, n_chars in count_prose_chars_by_slot(page).items():
        prose_chars[slot.token] += n_chars
    first_pos = {
        token: position for position, token in reversed(list(enumerate(page.tokens)))
    }
    content_hash = (
        xxhash.xxh64_intdigest(
            " ".join(block.text for block in page.blocks if block.prose).encode()
        )
        >> 1
    )
    return content_hash, [
        (t, owners.get(t, t), n, first_pos[t], prose_chars[t])
        for t, n in Counter(page.tokens).items()
    ]
