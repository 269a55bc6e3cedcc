"""URL lists against a plain search through all entries, on URLs made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dayledger.llm import url_lists


def made_up_urls() -> list[tuple]:
    pick = random.Random(9)
    hosts = ["com", "example.com", "www.example.com", "a.WWW.Example.com", "notexample.com", "x.net", "net", "free-bets.org", "m.free-bets.org", "bets-free.org", "alphabets.org", ""]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/es/", "/es/2#y", "/fr/", "?q=/en/", "#/en/", "/EN/", "/é/日"]
    urls = [f"{pick.choice(['http', 'HTTPS', ''])}://{host}{path}" for host in hosts for path in paths]
    return [None, "", "example.com/en/", "a://b://example.com/en/", "http://" + "a." * 20_000 + "com/" + "b/" * 20_000, "http://x.net\n.com/en/", *urls, *urls[:5]]


def judge(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    host = rest[: min((rest + c).index(c) for c in "/?#")]
    path = rest[len(host) :]
    path = path[: min((path + c).index(c) for c in "?#")]
    host = host.lower() if host.isascii() else host
    fits = [
        (h + p, verdict)
        for h, p, verdict in url_lists.RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if fits:
        return (host, path, *max(fits, key=lambda fit: len(fit[0])))
    words = host.replace("-", ".").split(".")
    return host, path, None, "block" if set(words) & set(url_lists.UNWANTED_WORDS) else "allow"


def pages_of(spark, urls):
    host, path = url_lists.url_parts("url")
    return spark.createDataFrame([(u,) for u in urls], "url string").withColumns({"host": host, "path": path, "key": F.lit(1)}).repartition(3)


def test_verdicts_equal_a_search_through_all_entries(spark):
    urls = made_up_urls()
    pages = pages_of(spark, urls)
    rules = spark.createDataFrame(url_lists.RULES, "host string, path string, verdict string")
    found = url_lists.judged(pages, rules, url_lists.unwanted_hosts(pages)).select("host", "path", "rule", "verdict")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(judge(url)) for url in urls)


def test_a_cascade_is_exact_for_all_keys_of_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_lists.Cascade(keys.where("listed").select("key"), keys.select("key"))
    assert len(cascade.filters) > 2
    assert keys.where(cascade.first([F.col("key")]).isNotNull() != F.col("listed")).count() == 0
    # the first filter alone lets other keys pass
    cascade.filters[1:] = []
    assert keys.where(cascade.first([F.col("key")]).isNotNull() != F.col("listed")).count() > 0


def test_empty_tables(spark):
    none = pages_of(spark, ["http://x.com/"]).where("false")
    rules = spark.createDataFrame(url_lists.RULES, "host string, path string, verdict string")
    assert url_lists.judged(none, rules, url_lists.unwanted_hosts(none)).collect() == []
    no_rules = url_lists.judged(pages_of(spark, ["http://x.com/"]), rules.where("false"), url_lists.unwanted_hosts(none))
    assert [(row["rule"], row["verdict"]) for row in no_rules.collect()] == [(None, "allow")]
