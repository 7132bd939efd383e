"""Verdicts on URLs, held against trying every listed entry."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tally.llm import url_filter
from tally.llm.url_filter import judge_urls

# Made-up URLs for the odd cases.
ODD = [
    None, "", "no-scheme.com/a", "http://", "http:///a/b", "HTTP://EXAMPLE.Com", "http://b.com?q=://a.com/a/", "x://É.com/a#b?c",
    "http://a.com:80/a/", "http://a..com/a/b", "http://a.com./a/", "http://a.com/" + "a/" * 3000, "http://a.com\n/a/",
]


def parts(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), host), path


def best_entry(host: str, path: str, listed: list[tuple]) -> tuple | None:
    fitting = [e for e in listed if (host == e[0] or host.endswith("." + e[0])) and path.startswith(e[1])]
    return max(fitting, key=lambda e: (len(e[0] + e[1]), len(e[0])), default=None)


# One block lets nearly every absent entry pass the filter; the exact join has to remove them.
@pytest.mark.parametrize("blocks", [1, url_filter.BLOCKS])
def test_verdicts_equal_trying_every_entry(spark, blocks):
    rng = random.Random(2)

    def host():
        return ".".join(rng.choice("abc") for _ in range(rng.randrange(1, 4))) + ".com"

    def path():
        return "/" + "".join(rng.choice("ab/") for _ in range(rng.randrange(6)))

    entries = {(host(), path()): rng.choice(["allow", "block"]) for _ in range(150)} | {("com", "/aa"): "block", ("", ""): "allow"}
    listed = [(*entry, verdict) for entry, verdict in entries.items()]
    urls = ODD + [f"http://{host()}{path()}?x" for _ in range(400)]
    rows = [(i, url, "clashing name") for i, url in enumerate(urls + urls[:50])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    table = spark.createDataFrame([*listed, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    found = {row["page_id"]: row for row in judge_urls(pages, table, blocks=blocks).collect()}
    assert len(found) == len(rows)
    for i, url, _ in rows:
        best = best_entry(*parts(url), listed)
        expected = (*parts(url), best and best[0] + best[1], best[2] if best else "allow")
        assert tuple(found[i][name] for name in ("host", "path", "rule", "verdict")) == expected, url


def test_empty_tables_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x")] * 2, "page_id long, url string")
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(row) for row in judge_urls(pages, nothing, unlisted="keep").collect()] == [(1, "http://a.com/x", "a.com", "/x", None, "keep")] * 2
    assert judge_urls(pages.where("false"), nothing).collect() == []


def test_no_python_runs_and_few_absent_entries_pass(spark, capsys):
    listed = spark.range(20_000).select(F.concat("id", F.lit(".com")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    urls = spark.range(20_000).select(F.struct(F.concat("id", F.lit(".org")).alias("host"), F.lit("/").alias("path")).alias("url"))
    assert url_filter._possible_entries(urls, listed, url_filter.BLOCKS).count() < 100
    capsys.readouterr()
    judge_urls(urls.select(F.concat(F.lit("http://"), "url.host").alias("url")), listed).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
