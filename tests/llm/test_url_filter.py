"""Test URL rules against a Python reference, and block propagation via synthetic redirects and canonical links."""

import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import col

from spokeflow.llm import queries, urls
from spokeflow.llm.url_filter import RULES_SCHEMA, apply_url_rules, infer_redirects
from tests.comparing import to_row_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def get_expected_verdict(page_id: int, url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, action)
        for action, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_query_applies_longest_matching_rule(spark, corpus, duck):
    expected = Counter(
        get_expected_verdict(*row[:2]) for row in duck.sql("FROM pages").fetchall()
    )
    assert (
        to_row_multiset(queries.url_verdicts(spark, corpus).select(*VERDICT_COLUMNS))
        == expected
    )


def test_edge_case_urls_match_reference(cluttered, frame):
    edge_urls = [
        None,
        "",
        "example.net/",
        "://",
        "://net/",
        "http://net",
        "http://a.NET?q=/",
    ]
    edge_urls += [
        "http://EXAMPLE.net/en/",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ]
    edge_urls += [
        "http://a.net:80/",
        "http://a.org/fr/?to=http://b.net/",
        "a?b://c..net/\n#d",
    ]
    edge_urls += ["x://É.net/", f"http://{'a.' * 50_000}net/{'b' * 200_000}"]
    rows = [
        (n, url, [None, "", "<link " * 50_000][n % 3])
        for n, url in enumerate(edge_urls)
    ]
    rows += [rows[4], (None, edge_urls[8], None)]
    result = apply_url_rules(
        cluttered(rows, PAGES_SCHEMA), frame(queries.URL_RULES, RULES_SCHEMA)
    )
    assert to_row_multiset(result.select(*VERDICT_COLUMNS)) == Counter(
        get_expected_verdict(*row[:2]) for row in rows
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(frame, as_if_large):
    blocked_url = "http://uncrawled.net/"
    blocked_link_html = make_canonical_link_html("http://uncrawled.net/")
    pages = {
        "http://a.com/1": (make_canonical_link_html(blocked_url), "block"),
        "HTTP://A.com/1#again": (None, "block"),
        "http://a.com/x/2": (
            "<META content='0; URL=../1' http-equiv=Refresh>",
            "block",
        ),
        "http://example.net/en/": (make_canonical_link_html("//a.com/x/2"), "allow"),
        "http://b.com/?a&b": (None, "block"),
        "http://c.com/": (make_canonical_link_html("http://b.com/?a&amp;b"), "block"),
        "http://d.com/": (
            f"<!--{blocked_link_html}--><script>'{blocked_link_html}'</script>",
            "allow",
        ),
        "http://e.com/": (
            blocked_link_html.replace("canonical", "icon")
            + make_canonical_link_html("//d.com/"),
            "allow",
        ),
        **{
            f"http://hot.com/{n}": (make_canonical_link_html("http://c.com/"), "block")
            for n in range(200)
        },
    }
    rows = [(n, url, html) for n, (url, (html, _)) in enumerate(pages.items())]
    redirect_rows = [
        ("http://b.com/?a&b", "http://hop.io/"),
        ("http://hop.io/", "http://example.net/en/"),
    ]
    redirects = frame(
        [*redirect_rows, (None, blocked_url), ("nonsense", blocked_url)],
        "old string, new string",
    )
    result = apply_url_rules(
        frame(rows, PAGES_SCHEMA), frame(queries.URL_RULES, RULES_SCHEMA), redirects
    )
    assert [(row.verdict, row.blocked_alias) for row in sorted(result.collect())] == [
        (verdict, blocked_url if verdict == "block" else None)
        for _, verdict in pages.values()
    ]


def test_allow_wins_ties_and_invalid_rules_are_ignored(frame):
    rules = [("block", "a.io", "/x"), ("allow", "io", "/xyz"), ("block", "B.io", None)]
    rules += [("block", "c.io", "/"), ("allow", "c.io", "/")]
    rules += [("block", None, "/"), ("?", "d.io", "")]
    pages = [(1, "h://a.io/xyz"), (2, "h://b.io"), (3, "h://c.io/"), (4, "h://d.io/")]
    result = apply_url_rules(
        frame([(*page, "") for page in pages], PAGES_SCHEMA), frame(rules, RULES_SCHEMA)
    )
    assert [(row.rule, row.verdict) for row in sorted(result.collect())] == [
        ("io/xyz", "allow"),
        ("b.io", "block"),
        ("c.io/", "allow"),
        (None, "allow"),
    ]


def test_link_resolution_matches_urljoin(frame):
    links = "g ./g g/ /g //h/g ?y g?y .. ../g ../../../g a/./b/..".split()
    bases = "http://a/b/c/d", "http://a"
    pairs = [(base, link) for base in bases for link in [*links, "ftp://x/y"]]
    resolved = frame(pairs, "a string, b string").select(
        urls.resolve(col("a"), col("b"))
    )
    assert [url for (url,) in resolved.collect()] == [urljoin(*pair) for pair in pairs]


def test_url_normalization(frame):
    expected_by_url = {
        "HTTP://WWW.A.com": "https://a.com/",
        "http://me@a.com.:80/x#top": "https://a.com/x/",
        "https://a.com:443/x/index.html?utm_source=feed": "https://a.com/x/",
        "https://a.com:/x/./y/../%7a.html?a=1&gclid=2&&b": "https://a.com/x/z.html?a=1&b",
        "https://a.com/x/%2E%2e/é+%2F%20%zz%.txt": "https://a.com/é+%2F%20%zz%.txt",
        "https://a.com/%2561/?gclid_not=1": "https://a.com/%2561/?gclid_not=1",
        "http://a.com:443/": "http://a.com:443/",
        "http://www.com./": "https://www.com/",
        "ftp://a.com/?": "ftp://a.com/",
        f"http://{'a.' * 50_000}b/{'c/' * 50_000}": f"https://{'a.' * 50_000}b/{'c/' * 50_000}",
        f"http://a.com/x/{'c/' * 50_000}{'../' * 50_000}": "https://a.com/x/",
        **dict.fromkeys([None, "", "a.com/x", "http:///x"]),
    }
    normalized = frame(zip(expected_by_url), "url string").select(
        urls.normalize_url(col("url"))
    )
    assert [url for (url,) in normalized.collect()] == list(expected_by_url.values())


def test_blocks_apply_to_equivalent_urls(cluttered, frame, as_if_large):
    verdicts = {
        "https://example.com:443/de/1": "block",
        "http://example.com./de/1/": "block",
        "http://me@example.com/en/../%64e/1?utm_medium=x": "block",
        "http://example.com/de": "block",
        "http://a.net": "block",
        "https://example.net:443/en/1": "allow",
        "http://example.net/en/../1": "allow",
        "http://example.com/design": "allow",
        "http://example.com:8080/de/": "allow",
        None: "allow",
    }
    pages = cluttered([(n, url, None) for n, url in enumerate(verdicts)], PAGES_SCHEMA)
    rules = frame(queries.URL_RULES, RULES_SCHEMA)
    result = sorted(apply_url_rules(pages, rules, infer_redirects(pages)).collect())
    assert [row.verdict for row in result] == list(verdicts.values())
    assert [row[:4] for row in result] == [
        get_expected_verdict(*page)[:4] for page in enumerate(verdicts)
    ]
    assert len({row.alias_class for row in result[:3]}) == 1


def test_empty_tables(frame):
    assert apply_url_rules(
        frame([], PAGES_SCHEMA), frame(queries.URL_RULES, RULES_SCHEMA)
    ).isEmpty()
    result = apply_url_rules(
        frame([(1, "http://a.net/", "")], PAGES_SCHEMA), frame([], RULES_SCHEMA)
    )
    assert result.first().verdict == "allow"
