"""URL verdicts: parsing, the longest rule, and trust over links."""

from __future__ import annotations

import pytest

from panelscore.llm.url_filter import judge_urls, spread_trust

URLS = [
    ("https://WWW.Example.com/en/1?x=/fr/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.example.com/en/9#top", "m.example.com", "/en/9", "example.com/en/", "block"),
    ("http://notexample.com/en/9", "notexample.com", "/en/9", "com/", "allow"),
    ("https://a.net/fr/?q=http://b.com/", "a.net", "/fr/", "net/fr/", "block"),
    ("https://a.net/FR/", "a.net", "/FR/", None, "allow"),
    ("http://x.com", "x.com", "", None, "allow"),
    ("http://x.org?y=://z.com/", "x.org", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("://Ärger.DE/p", "Ärger.de", "/p", None, "allow"),
    ("http://y.org/a\nb?c", "y.org", "/a\nb", None, "allow"),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(i, u[0], None, "clash") for i, u in enumerate(URLS)], "page_id long, url string, html string, host string")


def test_rules_and_parsing(pages):
    found = sorted(judge_urls(pages).collect())
    assert [tuple(r)[1:5] for r in found] == [u[1:] for u in URLS]


def test_a_host_that_links_to_blocked_hosts_is_blocked(spark):
    rows = [(0, "http://bad.net/fr/1", "<p>"), (1, "http://shady.org/1", '<a href="http://bad.net/fr/1">'), (2, "http://fine.org/1", '<a href="/fr/1">'),
            (3, "http://good.com/", "<a href='http://named.org/x'>"), (4, "http://named.org/", '<a href="//BAD.net/">')]
    found = {r.host: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found["shady.org"].verdict == "block" and found["shady.org"].distrust == pytest.approx(0.425)
    assert {h for h, r in found.items() if r.verdict == "block"} == {"bad.net", "shady.org"}
    assert found["named.org"].trust == pytest.approx(0.85) and found["fine.org"].distrust == 0
    assert found["bad.net"].distrust == pytest.approx(1)


def test_many_links_to_a_blocked_host_do_not_clear_those_who_link(spark):
    rows = [(0, "http://bad.net/fr/1", "<p>"), *[(i, f"http://h{i}.org/", '<a href="http://bad.net/">') for i in range(1, 101)],
            (101, "http://mixed.org/", '<a href="http://bad.net/">' + "".join(f'<a href="http://fine{i}.org/">' for i in range(9)))]
    found = {r.host: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {h for h, v in found.items() if v == "allow"} == {"mixed.org"}


def test_trust_matches_a_plain_power_iteration(spark):
    links = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3}
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.5), "c": (0.0, 0.0)}
    trust, distrust = {h: s[0] for h, s in seeds.items()}, {h: s[1] for h, s in seeds.items()}
    out = {h: sum(n for (s, _), n in links.items() if s == h) for h in seeds}
    into = {h: sum(n for (_, t), n in links.items() if t == h) for h in seeds}
    for _ in range(10):
        trust = {h: seeds[h][0] + 0.85 * sum(trust[s] * n / out[s] for (s, t), n in links.items() if t == h) for h in seeds}
        distrust = {h: seeds[h][1] + 0.85 * sum(distrust[t] * n / into[t] for (s, t), n in links.items() if s == h) for h in seeds}
    hosts = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")
    edges = spark.createDataFrame([(s, t, n) for (s, t), n in links.items()], "source string, target string, n long")
    for r in spread_trust(hosts, edges).collect():
        assert (r.trust, r.distrust) == pytest.approx((trust[r.host], distrust[r.host]))


def test_an_empty_table(pages):
    assert judge_urls(pages.where("false")).count() == 0
