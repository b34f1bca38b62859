"""Test main-text extraction on synthetic sites with known article text."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.support import corpora
from tests.support.compare import collect_sorted
from wordloom.llm import queries
from wordloom.llm.page_text import main_text
from wordloom.llm.page_tree import parse_html
from wordloom.llm.site_templates import extract_main_text, find_templates

PAGE_SCHEMA = "page_id long, url string, html string"
FRAGMENTS = "< > </ <p <div <nav <a href = \" ' <!-- <![ &# ; x \n".split(" ")
BANNER = "Welcome to our little site"
SMALL_PRINT = "Run by volunteers since long ago"


def make_non_semantic_page(paragraphs):
    """Build a page whose boilerplate is detectable only by its repetition across pages."""
    article_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>{BANNER}</div><div>{article_html}</div><table><tr><td>{SMALL_PRINT}</table>"


def extract_paragraphs(spark, pages):
    rows = [(n, f"https://{host}/{n}", page) for n, (host, page) in enumerate(pages)]
    extracted_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    return [
        text.split("\n\n")
        for _, text in collect_sorted(extracted_df, "page_id", "text")
    ]


def test_removes_subtree_only_on_hosts_where_it_repeats(spark, either_join):
    rng = random.Random(0)
    articles = [[support.prose(rng, 30), support.prose(rng, 20)] for _ in range(30)]
    for article in articles[::3]:
        article.append("A passage that a third of the articles share.")
    articles += [articles[1]] * 40
    hosts = ["small.test"] * 4 + ["large.test"] * 66
    pages = [
        (host, make_non_semantic_page(article))
        for host, article in zip(hosts, articles)
    ]
    actual = extract_paragraphs(spark, [*pages, ("other.test", pages[1][1])])
    assert actual == [*articles, [BANNER, *articles[1], SMALL_PRINT]]


def test_removes_notice_on_three_pages_regardless_of_host_size(spark, either_join):
    rng = random.Random(2)
    hosts = ["large.test"] * 600 + ["huge.test"] * 3300
    articles = [[support.prose(rng, 30)] for _ in hosts]
    pages = [
        (
            host,
            f"<div>Section {n // 3} is closed on Sundays</div>{make_non_semantic_page(article)}",
        )
        for n, (host, article) in enumerate(zip(hosts, articles))
    ]
    actual = extract_paragraphs(
        spark, [*pages, pages[-1], ("huge.test", "<p>bare"), ("huge.test", None)]
    )
    expected = [*articles, articles[-1], ["bare"], [""]]
    assert (
        sum(text != article for text, article in zip(actual, expected, strict=True))
        == 0
    )


def test_removes_line_repeated_in_every_article_of_a_site(spark):
    rng = random.Random(1)
    articles = [[support.prose(rng, 30)] for _ in range(12)]
    pages = [
        ("a.test", f"<article><p>{article[0]}<p>Tell your friends!</article>")
        for article in articles
    ]
    assert extract_paragraphs(spark, pages) == articles


def test_templates_match_reference_counts_per_host(spark, either_join):
    rng = random.Random(3)
    rows = []
    subtree_counts = Counter()
    page_counts = Counter()
    box_probs = {
        f"<div>Box {n}</div>": prob for n, prob in enumerate([1, 0.9, 0.5, 0.1, 0.03])
    }
    for n in range(150):
        host = f"h{int(rng.expovariate(0.5))}.test"
        boxes = [box for box, prob in box_probs.items() if rng.random() < prob]
        page = f"{''.join(boxes * 2)}<p>{support.prose(rng, 30)}"
        rows += [(n, f"https://{host}/{n}", page)] * rng.choice([1, 4])
        subtree_counts.update(
            (host, parse_html(box).elements()[0].digest) for box in boxes
        )
        page_counts[host] += 1
    assert collect_sorted(
        find_templates(spark.createDataFrame(rows, PAGE_SCHEMA))
    ) == sorted(
        (host, digest, n >= 8 and n / page_counts[host] >= 0.9)
        for (host, digest), n in subtree_counts.items()
        if n >= 3
    )


def test_preserves_full_article_regardless_of_revision_count(spark):
    rng, pages, expected = random.Random(4), [], []
    layouts = {
        "marked": "<nav>Home</nav><article><h1>{}</h1><p>{}</p>{}</article><footer>Legal</footer>",
        "unmarked": f"<div>{BANNER}</div><div><h2>{{}}</h2><div>{{}}</div>{{}}</div>",
        "apart": f"<div>{BANNER}</div><h1>{{}}</h1><div>{{}}</div><div>{{}}</div>",
    }

    def add_revisions(host, layout, notes):
        title = support.prose(rng, 3)
        paragraphs = [support.prose(rng, 15) for _ in range(5)]
        for note in notes:
            body_html = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            pages.append((host, layouts[layout].format(title, note, body_html)))
            expected.append([title, note, *paragraphs])

    for layout, n_other_articles in [
        ("marked", 0),
        ("marked", 20),
        ("unmarked", 9),
        ("apart", 20),
    ]:
        for n_revisions in (3, 7, 8, 100):
            for n_note_words in (0, 20):
                host = f"{layout}-{n_other_articles}-{n_revisions}-{n_note_words}.test"
                notes = [
                    f"Day {n} {support.prose(rng, n_note_words)}"
                    for n in range(n_revisions)
                ]
                add_revisions(host, layout, notes)
                for n in range(n_other_articles):
                    add_revisions(host, layout, [f"Other day {n}"])
    assert extract_paragraphs(spark, pages) == expected


@pytest.mark.parametrize("n_unclosed", [0, 250, 20_000])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<article class="post tag-cookies">{}</article>',
        '<article class="category-social-media">{}</article>',
        '<div class="content with-sidebar">{}</div>',
        '<div class="sidebar">{}</div>',
        "<form>{}</form>",
        "<main>{}</main>",
    ],
)
def test_keeps_content_and_drops_boilerplate_regardless_of_wrapper_and_depth(
    wrapper, n_unclosed
):
    blocks_by_fragment = {
        "<header><h2>Title</h2><nav><h1>Sections</h1></nav></header>": ["Title"],
        f"<p>A <b>bold</b> story{' that goes on' * 9}</p>": [
            f"A bold story{' that goes on' * 9}"
        ],
        "<aside><h1>Most read</h1></aside>": [],
        '<section id="binary-search"><p>Halve it</section>': ["Halve it"],
        '<section id="cookies"><p>Bake them</section>': ["Bake them"],
        '<div class="adSlot"><h1>Buy now</h1></div>': [],
        '<h2 id="related">Related work</h2>': ["Related work"],
        '<pre>x <span class="comment hljs-comment"># why</span></pre>': ["x # why"],
        "<ol><li><a href=/1>A source</a><li><a href=/2>More</a></ol>": [
            "A source",
            "More",
        ],
        '<section id="comments"><h1>3 comments</h1><p>Nice!</section>': [],
    }
    article_html = wrapper.format("".join(blocks_by_fragment))
    source = f"<nav><ul><li>Home</ul></nav>{article_html}<footer><p>Legal</footer>"
    expected = [block for blocks in blocks_by_fragment.values() for block in blocks]
    assert (
        main_text(parse_html("<font>" * n_unclosed + source)).split("\n\n") == expected
    )


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "a <b>bo</b>ld\n\t&amp;lt; &#x1F600;&nbsp; x < y",
            ["a bold &lt; \U0001f600 x < y"],
        ),
        (
            "<p>one<br>line<br> <br>2<p><b>3<ul><li>4<li>5",
            ["one line", "2", "3", "4", "5"],
        ),
        ("<head><title>t</title><p>a<script>'</p>'</script>b<!-- <p>c -->", ["ab"]),
        ('<P title="a > b">kept</P><p hidden>no</p><p>cut <a href="x', ["kept", "cut"]),
        ("<header>h</header><p>text<aside>s</aside><form>f</form><footer>f", ["text"]),
        (
            '<div class="cookie-notice">n</div><p>text<div id="comments"><p>c</div>',
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>see <a href=/>it</a>",
            ["see it"],
        ),
        (
            "<p>outside<article><header><h1>Head</h1>by me</header><p>in</article>",
            ["Head", "in"],
        ),
        (
            '<form><div class="has-sidebar"><main><p>wrapped</main></div></form>',
            ["wrapped"],
        ),
        (
            '<p>story<section class="comments"><article>reply</article></section>',
            ["story"],
        ),
        ("<nav>menu<article><h1>Never closed</h1></article>", ["Never closed"]),
        (
            "<main><article><h1>Head</h1></article><article>teaser</article></main>",
            ["Head"],
        ),
        (
            "<div><h1>Head</h1><p>the story</div><div><p>Nice!</div>",
            ["Head", "the story"],
        ),
        (
            "<div><h1>A</h1><p>lead</div><div><p>the story</div>",
            ["A", "lead", "the story"],
        ),
        ("<aside><article><h1>Other</h1></article></aside><p>the story", ["the story"]),
        (
            "<article class=has-comments><h1>Head</h1></article><p>a longer reply",
            ["Head"],
        ),
        (
            "<p>story<div id=comments><article><h1>Re</h1>a far longer reply</article>",
            ["story"],
        ),
        (
            "<article><h1>Head</h1><p>in<div class=ad>a far longer advert</article>",
            ["Head", "in"],
        ),
        ("<article></article><div class=ad>only an advert</div>", []),
        (
            "<div><ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><p>story</div>",
            ["story"],
        ),
        (
            "<div><a href=/>unclosed<article><h1>Head</h1><p>in</article></div>",
            ["Head", "in"],
        ),
        (
            f"<div><h1>Head</h1><p>{'x' * 300}</div><article><h3>Teaser",
            ["Head", "x" * 300],
        ),
        ("<nav>nothing else</nav>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_main_text_without_site_templates(source, blocks):
    assert main_text(parse_html(source)) == "\n\n".join(blocks)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalises_block_whitespace_for_arbitrary_input(fragments):
    text = main_text(parse_html("".join(fragments)))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_preserves_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [(None, None, None), (1, "", ""), *[(2, "no host", "<p>same")] * 5]
    rows.append((3, "https://a.test/", f"<p>{long_text}"))
    pages = support.with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "host", "recurring"
    )
    actual = extract_main_text(pages).collect()
    assert sorted(row.text for row in actual) == [
        "",
        "",
        *["same"] * 5,
        long_text.strip(),
    ]
    assert {row.host for row in actual} == {"host"}
    support.assert_extra_columns_preserved(actual)


def test_query_extracts_full_articles_from_sample_corpus(spark, medium_corpus):
    expected = []
    for page in corpora.read(medium_corpus, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>", article))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual = collect_sorted(queries.page_texts(spark, medium_corpus))
    assert [row[:4] for row in actual] == sorted(expected)
    assert any(template_chars for *_, template_chars in actual)


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert queries.page_texts(spark, support.write_corpus(tmp_path)).collect() == []
