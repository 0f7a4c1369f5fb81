"""URL verdicts: rules by hand, character models against a direct recursion."""

from __future__ import annotations

from math import log

import pytest

from boxpulse.llm import url_filter as U


def test_hosts_paths_and_rules(spark):
    cases = {
        "https://a.b.COM/x?y#z": ("a.b.com", "/x", "com/", "allow"),
        "http://com": ("com", "", None, None),
        "http://www.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://x.www.example.com/en/": ("x.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "ftp://net/es/?a://b": ("net", "/es/", "net/es/", "block"),
        "http://telecom/": ("telecom", "/", None, None),
        "a://b#/c://net/es/": ("b", "", None, None),
        "://ÄB.Com/\nq": ("Äb.com", "/\nq", "com/", "allow"),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    host, path = U.host_and_path()
    urls = spark.createDataFrame([(u,) for u in cases], "url string").select("url", host.alias("host"), path.alias("path"))
    got = urls.select("url", "host", "path", U.matching_rule(host, path, U.RULES).alias("r")).select("url", "host", "path", "r.*")
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == cases


def model(texts):
    """Probability of a character after a context, by the recursion over shorter contexts."""
    seen = {}
    for text in texts:
        for i in range(1, len(text)):
            for k in range(min(i, U.LONGEST - 1) + 1):
                after = seen.setdefault(text[i - k:i], {})
                after[text[i]] = after.get(text[i], 0) + 1

    def probability(context, char):
        shorter = probability(context[1:], char) if context else 1 / 256
        after = seen.get(context, {})
        total = sum(after.values()) + len(after)
        return (after.get(char, 0) + len(after) * shorter) / total if total else shorter

    return probability


def test_scores_equal_the_ratio_of_both_models(spark, monkeypatch):
    good = ["a.org/news/1", "a.org/news/22", "b.org/news/", "paper.org/"]
    bad = ["x.biz/win/1", "x.biz/win/win/", "casino.biz/a"]
    rows = [(t[:5], t[5:], t in good) for t in good + bad]
    values = U.gram_values(spark.createDataFrame(rows, "host string, path string, accepted boolean"))
    mark = lambda t: U.START + t + U.END
    accepted, rejected = model(map(mark, good)), model(map(mark, bad))
    asked = ["a.org/win/1", "news.biz/", "casino.org/" + "news/win/" * 300, "", "a.org/"]
    expected = {}
    for text in asked:
        chars = mark(text)
        contexts = [(chars[max(0, i - U.LONGEST + 1):i], chars[i]) for i in range(1, len(chars))]
        unheard = log(accepted("", "?") / rejected("", "?"))
        expected[text] = sum(log(accepted(*c) / rejected(*c)) for c in contexts) / len(contexts) - unheard
    urls = spark.createDataFrame([(t, "") for t in asked] + [("a.org/", "")], "host string, path string")
    for piece in (7, 1000):
        monkeypatch.setattr(U, "PIECE", piece)
        got = {r["host"]: r for r in U.with_scores(urls, values).collect()}
        assert got["a.org/"]["copies"] == 2
        assert {h: r["score"] for h, r in got.items()} == pytest.approx(expected, rel=1e-9)


def test_cutoff_parts_accepted_from_rejected(spark):
    scored = spark.createDataFrame([(0.1, False), (0.2, False), (0.4, True), (0.5, True), (0.5, False)], "score double, accepted boolean")
    assert U.best_cutoff(scored) == pytest.approx(0.3)
    assert U.best_cutoff(scored.filter("accepted")) is None


def test_every_page_gets_a_verdict(spark):
    good = [(i, f"http://shop{i}.com/garden/{i}") for i in range(200)]
    bad = [(1000 + i, f"http://s{i}.net/es/casino-win/{i}") for i in range(200)]
    open_urls = [(2001, "http://shop.org/garden/7"), (2002, "http://s.org/es/casino-win/7"), (2002, "http://s.org/es/casino-win/7"),
                 (None, None), (2003, "no host"), (2004, "http://" + "garden/" * 3000)]
    pages = spark.createDataFrame(good + bad + open_urls, "page_id long, url string").selectExpr("*", "1 AS host", "2 AS verdict")
    got = U.judge_urls(pages).collect()
    assert len(got) == len(good + bad + open_urls)
    by_id = {r["page_id"]: r["verdict"] for r in got}
    assert by_id[2001] == by_id[2004] == "allow" and by_id[2002] == "block" and {by_id[None], by_id[2003]} <= {"allow", "block"}
    alone = U.judge_urls(pages.filter("page_id > 2000")).collect()
    assert [r["verdict"] for r in alone] == ["allow"] * 5
    assert U.judge_urls(pages.limit(0)).isEmpty()
