"""Test rules and aliases on synthetic URLs against hand-written cases and a graph search."""

import random

import pytest

from farebox.llm.queries import URL_RULES
from farebox.llm.urls import MAX_HOST_LENGTH, classify_urls
from tests.llm.support import collect_by_id, create_df, add_conflicting_columns
from tests.support import assert_same_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
RULE_SCHEMA = "host string, path string, verdict string"
REDIRECT_SCHEMA = "url string, target string"


def make_canonical_link(target):
    return f'<head><LINK href="{target}" rel=canonical>'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 100_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("a.net/no-scheme", "", "", None, "allow"),
        (
            "HTTP://É.Example.NET/en/X?q#f",
            "É.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/?u=http://a.net/", "planet", "/", None, "allow"),
        ("http://a.org/fr/\nx", "a.org", "/fr/\nx", "org/fr/", "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
        # No rule matches these URLs as written, but their normalized forms are blocked.
        ("http://a.net", "a.net", "", None, "block"),
        ("http://me@a.net.:80/x", "me@a.net.:80", "/x", None, "block"),
    ]
    indexed_cases = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages_df = create_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, case[0], None) for page_id, case in indexed_cases],
    )
    edge_case_rules = [
        ("ORG", "/fr/", "block"),
        (None, "/", "block"),
        ("planet", "/", None),
    ] * 2
    rules_df = add_conflicting_columns(
        create_df(spark, RULE_SCHEMA, [*URL_RULES, *edge_case_rules]), "url suffix"
    )
    result_df = classify_urls(
        add_conflicting_columns(pages_df, "host rule verdict address"), rules_df
    ).drop("blocked_as")
    assert_same_rows(
        rows(result_df), [(page_id, *case[1:]) for page_id, case in indexed_cases]
    )


def test_blocks_propagate_along_declared_links_but_not_through_allowed_pages(spark):
    cases = [
        (
            "http://a.io/1",
            make_canonical_link("//b.io/2?x=1&amp;utm_source=a"),
            "block",
        ),
        (
            "https://b.io/2?x=1#top",
            '<meta content="0; URL=//c.net/" http-equiv=refresh>',
            "block",
        ),
        ("http://a.io/deep/3", make_canonical_link("../1"), "block"),
        ("http://m.a.io/1", None, "block"),
        ("http://spam.net/", make_canonical_link("http://good.org/fr/"), "block"),
        ("http://good.org/fr/", "", "allow"),
        ("http://mirror.io/", make_canonical_link("http://good.org/fr/"), "allow"),
        (
            "http://quoting.io/",
            f"<!-- {make_canonical_link('http://c.net/')} -->",
            "allow",
        ),
        (
            "http://broken.io/",
            make_canonical_link("http://[c.net/") + "<link " * 100_000,
            "allow",
        ),
        (None, make_canonical_link("http://c.net/"), "allow"),
    ]
    pages_df = create_df(
        spark, PAGE_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    rows_by_id = collect_by_id(
        classify_urls(pages_df, create_df(spark, RULE_SCHEMA, URL_RULES))
    )
    assert [rows_by_id[n].verdict for n in sorted(rows_by_id)] == [
        verdict for _, _, verdict in cases
    ]
    assert [rows_by_id[n].blocked_as for n in range(5)] == ["https://c.net/"] * 4 + [
        None
    ]


def test_redirects_with_cycles_and_hub_match_graph_search(spark):
    rng = random.Random(0)
    domains = rng.choices(["io", "net", "org"], [16, 1, 3], k=300)
    urls = [f"http://h{n}.{domain}/fr/" for n, domain in enumerate(domains)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(130)]
    links += [(url, urls[0]) for url in urls[:60]] + [
        (dst, src) for src, dst in links[:20]
    ]
    blocked = {url for url in urls if ".net" in url}
    edges = [
        (src, dst) for pair in links for src, dst in (pair, pair[::-1]) if ".io" in dst
    ]
    while frontier := {dst for src, dst in edges if src in blocked} - blocked:
        blocked |= frontier

    pages_df = create_df(
        spark, PAGE_SCHEMA, [(n, url, None) for n, url in enumerate(urls[:250])]
    )
    redirects_df = create_df(
        spark, REDIRECT_SCHEMA, [*links, (None, urls[1]), (urls[2], None)]
    )
    blocked_df = classify_urls(
        pages_df, create_df(spark, RULE_SCHEMA, URL_RULES), redirects_df
    ).where("verdict = 'block'")
    assert {urls[n] for (n,) in rows(blocked_df, "page_id")} == blocked & set(
        urls[:250]
    )


def test_rejects_rule_exceeding_max_host_length(spark):
    rules_df = create_df(
        spark, RULE_SCHEMA, [*URL_RULES, ("a" * (MAX_HOST_LENGTH + 1), "/", "block")]
    )
    with pytest.raises(ValueError, match="host has over"):
        classify_urls(create_df(spark, PAGE_SCHEMA, []), rules_df)


def test_empty_inputs_return_empty_result(spark):
    assert classify_urls(
        *(
            create_df(spark, schema, [])
            for schema in (PAGE_SCHEMA, RULE_SCHEMA, REDIRECT_SCHEMA)
        )
    ).isEmpty()
