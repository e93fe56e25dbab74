"""Test main-text extraction on synthetic pages, both hand-written and held out from training."""

import random
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import extraction, queries
from tests.llm.support import (
    create_df,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE_TEXT = generate_text(0, 40)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    offsets = range(len(scores) + 1)
    max_sum = max(sum(scores[start:end]) for start in offsets for end in offsets)
    assert sum(scores[extraction.find_max_subarray(scores)]) == max_sum


@pytest.mark.parametrize(
    "html, expected",
    [
        ("", ""),
        ("just  text,\n1 < 2 &amp;lt; &#x1D49C;", "just text, 1 < 2 &lt; 𝒜"),
        ("<nav>only a menu</nav><!-- never closed", ""),
        (
            "<article><h1>A</h1><p>b<b>c</b><br>d<p title='>'>e</article>after it",
            "A bc d e",
        ),
        ("<ARTICLE>a<script>x='</p>'</script> b<style>p{}</style></ARTICLE>", "a b"),
        (
            "<header>site</header><article><header><h1>Title</h1></header><p>one</p>"
            "<div class='inlineAd'><div>buy</div>now</div><form>mail</form><p hidden>no<p>two"
            f"<section id=comments><article><p>{ARTICLE_TEXT}</article></section></article>",
            "Title one two",
        ),
        (
            f"<div class='has-sidebar'><p>{ARTICLE_TEXT}</p><aside>{ARTICLE_TEXT * 2}</aside></div>",
            ARTICLE_TEXT,
        ),
        (f"<form><main><p>{ARTICLE_TEXT}</main></form>", ARTICLE_TEXT),
        (f"<div role=main><h1>A</h1><div>b</div></div><p>{ARTICLE_TEXT}", "A b"),
        ("<div>a b</div><div>c d</div>", "a b"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_without_learned_weights(html, expected):
    assert extraction.extract_main_text(html, {}) == expected


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a b='", "<!--", "<", "<script>", "<p><b>x "]
)
def test_large_malformed_pages_parse_in_linear_time(unit):
    assert ARTICLE_TEXT in extraction.extract_main_text(
        f"<article>{ARTICLE_TEXT}</article>" + unit * 50_000, {}
    )


def unmarked_page(seed):
    """Return (html, text) with content in plain divs and boilerplate in paragraphs and table cells."""
    rng = random.Random(seed)

    def make_blocks(count, max_words):
        return [
            generate_text(rng.random(), rng.randint(2, max_words)) for _ in range(count)
        ]

    article_blocks = make_blocks(rng.randint(3, 8), 30)
    menu = "".join(f"<li><a href=x>{block}</a></li>" for block in make_blocks(6, 3))
    teasers = "".join(
        f"<tr><td><p>{block}</p></td></tr>" for block in make_blocks(3, 60)
    )
    body = "".join(f"<div>{block}</div>" for block in article_blocks)
    return f"<body><ul>{menu}</ul>{body}<table>{teasers}</table></body>", " ".join(
        article_blocks
    )


def test_learned_weights_generalize_to_held_out_pages(spark):
    labelled = [*map(unmarked_page, range(40)), (None, "text"), ("<p>no label", None)]
    weights = extraction.learn_weights(
        create_df(spark, "html string, text string", labelled)
    )
    assert all((weight < 0) == is_tag for (is_tag, _, _), weight in weights.items())

    def count_exact_matches(model_weights):
        held_out = map(unmarked_page, range(100, 200))
        return sum(
            extraction.extract_main_text(html, model_weights) == text
            for html, text in held_out
        )

    assert count_exact_matches(weights) >= 95 and count_exact_matches({}) < 50


def article_of(html):
    inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    pages = read_sample_rows(data_dir, "pages", "page_id", "html")
    actual = rows(queries.main_text(spark, sample_dir), "page_id", "text")
    assert_same_rows(actual, [(page_id, article_of(html)) for page_id, html in pages])

    train_df = queries.read_table(spark, sample_dir, "pages").where("page_id % 2 = 0")
    weights = extraction.learn_weights(
        extraction.label_by_article(train_df, max_pages=20)
    )
    held_out = [html for page_id, html in pages if page_id % 2]
    semantic_tags = re.compile(r'(</?)(article|nav|footer|div class="ad")')
    stripped_pages = [semantic_tags.sub(r"\1div", html) for html in held_out]
    assert [
        extraction.extract_main_text(html, weights) for html in stripped_pages
    ] == list(map(article_of, held_out))


BODY = f"<h1>Big news</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>"
TOLD = f"Big news {ARTICLE_TEXT} {ARTICLE_TEXT}"
MENU_HTML = "<ul><li><a href=/>Home</a></li><li><a href=/about>About us</a></li></ul>"
SIDEBAR = f"<div class=sidebar><p>{generate_text(1, 20)}</p></div>"
REPLY = f"<p>{generate_text(2, 200)}</p>"
# Layouts with misleading markup, mapped to the text expected after the article body.
LAYOUTS = {
    f"<article class='post comments-open'>{BODY}</article>": "",
    f"<div class='layout sidebar-right'><article>{BODY}</article>{SIDEBAR}</div>": "",
    f"<form><div class=nav>{MENU_HTML}</div><article>{BODY}</article><form>Search</form></form>": "",
    f"<form><div>{BODY}</div>{SIDEBAR}</form>": "",
    f"<main>{BODY}</main><article>Read this next</article>": "",
    f"<article><h1>Read this</h1></article><main>{BODY}</main>": "",
    f"<article>{BODY}<section id=related-work><p>Old work</p></section></article>": "Old work",
    f"<article>{BODY}<h2 id=social-impact>Impact</h2><p>Some</p></article>": "Impact Some",
    f"<article>{BODY}<div class=related-reading>{MENU_HTML}</div><p class=share>Tell</p></article>": "",
    f"<div>{MENU_HTML}</div><div>{BODY}<ul><li>one</li><li>two</li></ul></div>": "one two",
    f"<div>{BODY}<div>The end.</div></div><div>All rights reserved</div>": "The end.",
    f"<article>{BODY}<article>{REPLY}</article></article>": "",
    f"<div>{BODY}</div><section id=comments><article>{REPLY * 3}</article></section>": "",
}


def test_extracts_full_article_despite_misleading_markup(spark, data_dir, tmp_path):
    page_template = (
        "<html><body><nav>Home</nav>{}<footer>Imprint</footer></body></html>"
    )
    synthetic_pages = [
        (-n, page_template.format(layout)) for n, layout in enumerate(LAYOUTS, 1)
    ]
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        read_sample_rows(data_dir, "pages", "page_id", "html") + synthetic_pages,
    )
    add_conflicting_columns(pages, "url").write.parquet(f"{tmp_path}/pages.parquet")
    actual = dict(rows(queries.main_text(spark, str(tmp_path)), "page_id", "text"))
    expected = [f"{TOLD} {suffix}".strip() for suffix in LAYOUTS.values()]
    assert [actual[page_id] for page_id, _ in synthetic_pages] == expected


def test_extracts_text_for_every_edge_case_row(spark):
    long_text = generate_text(1, 200_000)
    pages = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, f"<p>{long_text}")]
    actual = extraction.extract_text(
        add_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages), "text lot")
    )
    expected = [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, long_text)]
    assert_same_rows(rows(actual, "page_id", "text"), expected)
    assert extraction.extract_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()
