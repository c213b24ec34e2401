"""Test that complete articles are extracted from the surrounding HTML boilerplate. All pages are synthetic."""

import html
import json
import re
from collections import Counter, defaultdict

import pytest

from swipewatch.llm import jobs
from swipewatch.llm.markup import Page
from swipewatch.llm.templates import Template, infer_templates, extract_main_text
from tests.llm.samples import prose, read, table, to_sorted_tuples, write_corpus

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>
        <span class="date">Monday</span></header>{body}<div class="share-bar">{other}</div><footer>{other}</footer>
        </article><section id="comments"><article>{long}</article></section></main><aside>{long}</aside>""",
    "named": """<form><div class="page has-sidebar"><div id="cookieBanner">{other}</div><div class="post-{n}">
        <h1>{title}</h1>{body}</div><div class="sidebar"><p>{long}</div><div role="contentinfo">{other}</div></div>""",
    "opaque": """<div class="c1">{menu}</div><div class="c2">{other}</div><div class="c3"><h1>{title}</h1>
        <div class="c4">{body}</div></div><div class="c5">{comments}</div><div class="c6">{other}</div>""",
    "bare": "<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{body}{comments}</div><div><p>{other}</p></div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}<tr><td>{other}</table>",
}
NOTICE = '<div class="x">Printed on recycled electrons.</div>'


def build(layout, seed, n_paragraphs=None, ending=""):
    """Return the HTML of a synthetic page and its expected article text."""
    title = prose("ka", 4, seed)
    paragraphs = [
        prose("ol", 40, f"{seed}:{i}") for i in range(n_paragraphs or 2 + seed % 3)
    ]
    comments = (
        f'<div class="k"><b>{prose("ka", 1, i)}</b><p>{prose("zh", 50, seed + i)}</p></div>'
        for i in range(3)
    )
    source = LAYOUTS[layout].format(
        n=seed,
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs) + ending,
        menu="<ul>"
        + "".join(
            f'<li><a href="/">{word}</a>' for word in prose("ka", 5, -seed).split()
        )
        + "</ul>",
        other=prose("zh", 6, seed),
        long=prose("zh", 300, seed),
        comments="".join(comments),
    )
    return source, " ".join([title, *paragraphs])


def extract(spark, pages, **options):
    pages_df = table(
        spark,
        "pages",
        [(n, f"http://{host}/{n}", source) for n, (host, source) in enumerate(pages)],
    )
    return [
        text
        for *_, text in to_sorted_tuples(
            extract_main_text(pages_df, infer_templates(pages_df), **options)
        )
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "plain  &amp;\n simple &lt;b&gt; &#x1F600;&nbsp;a < b",
            "plain & simple <b> 😀 a < b",
        ),
        (
            "<p>un<b>bro</b>ken<br>line<p title='a>b'>next<!-- <p>no -->, more",
            "unbroken line next, more",
        ),
        (
            '<title>no</title><script>"</p>no"</script><STYLE>no</Style><p>yes<script>never closed',
            "yes",
        ),
        (
            "<p>a<span hidden><span>no</span>no</span>b<button>no</button><img src=x> <a href=/>c</a>",
            "ab c",
        ),
        (
            "<article><ul><li>one<li>two</ul><pre> x\n <i class=comment>y</i></pre></article>no",
            "one two x y",
        ),
        ("</div></p><article></article><div>no</div>", ""),
        (
            "<nav><a href=/>no</a><main><p>the menu was never closed",
            "the menu was never closed",
        ),
        ("<div>" * 5_000 + "deep &#" + "9" * 5_000, "deep \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(8),
)
def test_extracts_text_from_markup(source, text):
    assert Template(None).main_text(source.encode()) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_template(layout):
    source, article = build(layout, 1)
    assert Template(None).main_text(source.encode()) == article


def test_extracts_article_split_by_advert():
    first = prose("ol", 90, 1)
    second = prose("ol", 60, 2)
    source = (
        f"<div><p>{first}</p></div><div><p>Buy now.</p></div><div><p>{second}</p></div>"
    )
    assert Template(None).main_text(source.encode()) == f"{first} {second}"


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_unmarked_boilerplate_is_removed_only_with_template(
    spark, tiny_slices, max_broadcast_bytes
):
    pages = [
        (layout, *build(layout, n, ending=NOTICE * (n % 4 > 0)))
        for layout in LAYOUTS
        for n in range(16)
    ]
    assert "recycled" in Template(None).main_text(pages[1][1].encode())
    actual = extract(
        spark, [page[:2] for page in pages], max_broadcast_bytes=max_broadcast_bytes
    )
    assert actual == [article for *_, article in pages]


def test_duplicate_articles_and_shared_quotes_are_not_boilerplate(spark):
    source, article = build("semantic", 1, n_paragraphs=1)
    duplicates = [("copies", f"{source}<footer>{n}</footer>") for n in range(5)]
    pages_with_quote = [
        build("bare", n, ending="<p>A much quoted line.</p>") for n in range(5)
    ]
    actual = extract(
        spark, duplicates + [("quoting", page) for page, _ in pages_with_quote]
    )
    assert actual == [article] * 5 + [
        f"{text} A much quoted line." for _, text in pages_with_quote
    ]


def test_host_template_locates_short_article(spark):
    articles = ["Brief.", *(prose("ol", 200, n) for n in range(5))]
    layout = '<div class="u"><p>{}</p></div><div class="v"><p>{}</p></div>'
    pages = [
        ("host", layout.format(prose("zh", 9, n), text))
        for n, text in enumerate(articles)
    ]
    assert extract(spark, pages) == articles


def test_rejects_equivalence_classes_out_of_order_or_spanning_slots():
    page = Page(b"a<br>b<br>c<br>d")
    tokens = {block.text: page.tokens[block.position] for block in page.blocks}

    def get_slot_text(*classes):
        encoded = [
            {"members": [{"token": tokens[t], "prose": 0} for t in members]}
            for members in classes
        ]
        return "".join(
            block.text for block in Template(json.dumps(encoded)).match(page)[0]
        )

    assert (
        get_slot_text("ad", "bc"),
        get_slot_text("ad", "cb"),
        get_slot_text("ac", "bd"),
    ) == ("", "bc", "bd")


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_all_text_in_article_slot(spark, tag):
    layouts = [
        '<h1>{0}</h1><article class="post comments-open"><p>{1}</p><p>{2}</p></article>',
        '<article><h1>{0}</h1><p>{1}</p><section id="related-work"><h2>Related work</h2><p>{2}</p></section></article>',
        '<article><h1>{0}</h1><p>{1} <span class="share-price">{0}</span> {2}</p></article>',
        "<article><header><h1>{0}</h1><p>{1}</p></header><div><p>{2}</p></div></article>",
        '<article><h1>{0}</h1><p>{1}</p><div class="s"><b>Step 1</b><p>{2}</p></div><div class="s"><b>Step 2</b><p>{1}'
        "</p></div></article>",
        '<article><h1>{0}</h1><p>{1}</p><ul><li><a href="/a">{0}</a><li><a href="/b">See also</a></ul></article>',
    ]
    wrapper = '<div><a href="/">Home</a></div><div class="q">{}</div>{}<div class="z">{}</div>'
    pages, expected = [], []
    for host, layout in enumerate(layouts):
        for n in range(10):
            content = layout.replace("article", tag).format(
                prose("ka", 4, n), prose("ol", 40, n), prose("ol", 70, -n)
            )
            pages.append(
                (
                    f"host{host}",
                    wrapper.format(prose("zh", 5, n), content, prose("zh", 5, -n)),
                )
            )
            expected.append(" ".join(re.sub("<[^>]*>", " ", content).split()))
    assert extract(spark, pages) == expected


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    sources = [build("opaque", n, ending=NOTICE * (n % 4 > 0))[0] for n in range(12)]
    pages = [Page(source.encode()) for source in sources]
    tokens_by_vector = defaultdict(set)
    counts = [Counter(page.tokens) for page in pages]
    for token in set().union(*counts):
        tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    owner_by_token = {
        page.tokens[block.position]: block.owner.token
        for page in pages
        for block in page.blocks
    }
    frequent = (
        tokens
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 3
    )
    expected = [
        sorted(token for token in tokens if owner_by_token.get(token, token) in tokens)
        for tokens in frequent
    ]
    pages_df = table(
        spark,
        "pages",
        [(n, f"http://host/{n}", source) for n, source in enumerate(sources)],
    )
    inferred_classes = Template(infer_templates(pages_df).first().template).classes
    actual = [
        sorted(member["token"] for member in token_class["members"])
        for token_class in inferred_classes
    ]
    assert len(actual) >= 4 and sorted(actual) == sorted(
        tokens for tokens in expected if len(tokens) > 1
    )


def test_template_extracts_articles_without_semantic_markup(spark, medium_dir):
    def obfuscate(source):
        return re.sub(
            r"<(/?)(article|footer|h1|li|nav|ul)\b", r"<\1div", source
        ).replace('class="ad"', 'class="x9"')

    pages = [
        (url.split("/")[2], source) for _, url, source in read(medium_dir, "pages")
    ]
    pages = [
        (host if n % 2 else "pooled", source) for n, (host, source) in enumerate(pages)
    ]
    pages = [page for page in pages if sum(host == page[0] for host, _ in pages) >= 5]
    expected = [Template(None).main_text(source.encode()) for _, source in pages]
    assert (
        extract(spark, [(host, obfuscate(source)) for host, source in pages])
        == expected
    )
    assert [
        Template(None).main_text(obfuscate(source).encode()) for _, source in pages
    ] != expected


def test_job_extracts_complete_articles(spark, medium_dir, tmp_path):
    def reference_article(source):
        match = re.search("<article>(.*)</article>", source or "", re.DOTALL)
        return " ".join(
            html.unescape(re.sub("<[^>]*>", " ", match[1] if match else "")).split()
        )

    pages = read(medium_dir, "pages")
    long_page = f"<article>{'<p>😀 many' * 20_000}</article>"
    pages += [
        pages[0],
        (-1, pages[0][1], None),
        (-2, "", ""),
        (None, None, pages[1][2]),
        (-3, pages[0][1], long_page),
    ]
    expected = [
        (n, url, reference_article(source), len(reference_article(source)))
        for n, url, source in pages
    ]
    assert to_sorted_tuples(
        jobs.extract_articles(spark, write_corpus(tmp_path, pages=pages))
    ) == to_sorted_tuples(expected)
