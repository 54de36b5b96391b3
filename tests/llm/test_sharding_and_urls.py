import random
from collections import Counter

import pytest

from ohlcflow.llm.sharding import interleave
from ohlcflow.llm.urls import judge_urls


@pytest.mark.parametrize("rows_per_cell", [7, 4000])
def test_shards_are_equal_and_hold_the_mixture(spark, rows_per_cell):
    # Sources of very different size, one null, with repeated rows and a clashing column.
    sources = ["hot"] * 400 + ["mid"] * 150 + ["small"] * 37 + [None] * 16
    rows = [(i // 2, source, 9) for i, source in enumerate(sources)]
    table = spark.createDataFrame(rows, "id long, source string, slot int").repartition(5)
    shards = 8
    placed = interleave(table, shards, rows_per_cell=rows_per_cell).collect()
    assert Counter((row.id, row.source) for row in placed) == Counter(row[:2] for row in rows)
    sizes = Counter(row.shard for row in placed)
    assert set(sizes) == set(range(shards)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(shards):
        own = [row for row in placed if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own)))
        for source, total in Counter(sources).items():
            assert abs(sum(row.source == source for row in own) - total / shards) <= 2
    again = interleave(table.repartition(2), shards, rows_per_cell=rows_per_cell).collect()
    assert sorted(map(str, again)) == sorted(map(str, placed))


def test_fewer_rows_than_shards_and_none(spark):
    few = spark.createDataFrame([(i, "a") for i in range(3)], "id long, source string")
    assert sorted(row.slot for row in interleave(few, 5).collect()) == [0, 0, 0]
    assert interleave(few.limit(0), 5).count() == 0


RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
    ("com", "/de/", "allow"),
    (None, "/", "block"),
]


def judged(url):
    """The verdict on a url, trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), verdict == "block", h + p, verdict)
        for h, p, verdict in RULES
        if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_urls_as_by_trying_every_rule(spark):
    pick = random.Random(5)
    urls = [None, "", "no scheme", "http://", "a://b://example.org/es/", "http://EXAMPLE.org", "http://org/x", "http://a..com/de/"]
    hosts = ["example.org", "blog.example.ORG", "notexample.org", "x.com", "com", "a.net", "éx.com", "user@x.com:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/de/", "/de/x#y", "/fr/\nz", "?/de/", "/" + "long/" * 300]
    urls += [f"https://{pick.choice(hosts)}{pick.choice(paths)}" for _ in range(300)]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls)
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == judged(row.url), row.url


def test_no_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [(row.rule, row.verdict) for row in judge_urls(pages, none).collect()] == [(None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_a_host_of_many_labels_has_few_possible_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/x", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://" + "a." * 30_000 + "b.org/x",), ("http://b.org/y",)], "url string")
    assert [(row.rule, row.verdict) for row in judge_urls(pages, rules).orderBy("url").collect()] == [("b.org/x", "block"), ("org/", "allow")]
