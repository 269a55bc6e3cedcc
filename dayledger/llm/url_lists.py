"""URL lists looked up exactly and without a join, through cascades of Bloom filters.

A Bloom filter of the listed keys also lets some other keys pass.  All keys that the pages can ask for
are known, so those that pass wrongly are encoded in a second filter, the listed keys that the second
one lets pass in a third, and so on until no key is left.  A key is listed exactly if the first filter
that turns it away is an even one.  All filters together take about two bytes for each listed key; they
are all that is sent to the tasks, and pages are judged where they are read.

A list holds hosts with paths.  An entry fits its host and all subdomains where the path begins with the
entry's; of several the longest wins, then the one with the longer host.  A page follows the entry of the
rules that fits its URL.  Where none fits, it is blocked if its host, or a domain above it, is listed as
unwanted.

A null URL, or one without ``://``, has an empty host and path and is allowed.  Repeated pages are judged
alike, an empty table gives no rows, and very long URLs are matched as a whole: only as many labels and
characters are compared as the list's entries have.  Other columns than the URL are passed through.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.words import mix
from dayledger.session import intermediate_tables, write_once

#: Host, path and verdict of the rules that come before any list of hosts.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Words that mark a host as unwanted where they stand between the dots and hyphens of its name.
UNWANTED_WORDS = ("ads", "adult", "bets", "betting", "casino", "pills", "porn", "spam", "viagra", "xxx")
SALTS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class BloomFilter:
    """A packed bit array in which a key sets ``probes`` bits; ``level`` varies the bits between filters."""

    packed: np.ndarray
    probes: int
    level: int

    @staticmethod
    def sized(keys: int, rate: float, level: int) -> BloomFilter:
        """An empty filter that lets about ``rate`` of the keys outside ``keys`` pass."""
        bits = max(64, math.ceil(keys * math.log2(1 / rate) / math.log(2)))
        return BloomFilter(np.zeros(-(-bits // 8), np.uint8), max(1, round(math.log2(1 / rate))), level)

    def bits(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """A row for each key: the bits it sets, from two independent hashes."""
        start = mix(one + np.uint64(self.level) * SALTS[0])
        step = mix(two + np.uint64(self.level) * SALTS[1]) | np.uint64(1)
        return (start[:, None] + step[:, None] * np.arange(self.probes, dtype=np.uint64)) % np.uint64(len(self.packed) * 8)

    def passes(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        bits = self.bits(one, two)
        return (self.packed[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)

    def filled(self, keys: DataFrame) -> BloomFilter:
        """The filter with the bits of ``keys`` set; bytes are put together by the tasks."""

        @F.arrow_udf("array<bigint>")
        def bits(one: pa.Array, two: pa.Array) -> pa.Array:
            found = self.bits(*unsigned(one, two)).astype(np.int64)
            return pa.array(list(found), pa.list_(pa.int64()))

        found = keys.select(F.explode(bits("one", "two")).alias("bit"))
        parts = found.groupBy(F.shiftright("bit", 3).alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("set"))
        packed = self.packed.copy()
        for row in parts.toLocalIterator():  # at most the bytes of the filter
            packed[row["byte"]] = row["set"]
        return BloomFilter(packed, self.probes, self.level)


def unsigned(*hashes: pa.Array) -> list[np.ndarray]:
    return [h.to_numpy(zero_copy_only=False).view(np.uint64) for h in hashes]


def hashed(key: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of a key."""
    return [F.xxhash64(key).alias("one"), F.xxhash64(F.lit(1), key).alias("two")]


class Cascade:
    """Exact membership of the keys of ``universe`` in ``listed``; both have a text column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.filters: list[BloomFilter] = []
        spark = listed.sparkSession
        with intermediate_tables(spark, "url-keys"):
            encoded = write_once(spark, listed.select("key", *hashed("key")).distinct(), "listed")
            others = universe.select("key", *hashed("key"))
            size = others.agg(F.approx_count_distinct("one")).first()[0]
            n = encoded.count()
            rate = min(0.5, n / (math.sqrt(2) * max(size, 1)))
            while n:
                self.filters.append(BloomFilter.sized(n, rate, len(self.filters)).filled(encoded))
                wrong = others.where(self._passes_last("one", "two"))
                if len(self.filters) == 1:
                    wrong = wrong.distinct().join(encoded, "key", "left_anti")
                encoded, others = write_once(spark, wrong, "passed"), encoded
                n, rate = encoded.count(), 0.5

    def _passes_last(self, one: str, two: str) -> Column:
        last = self.filters[-1]

        @F.arrow_udf("boolean")
        def passes(one: pa.Array, two: pa.Array) -> pa.Array:
            return pa.array(last.passes(*unsigned(one, two)))

        return passes(one, two)

    def holds(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether each hashed key of the universe is listed."""
        turned_away = np.full(len(one), len(self.filters))
        left = np.arange(len(one))
        for level, bloom in enumerate(self.filters):
            passed = bloom.passes(one[left], two[left])
            turned_away[left[~passed]] = level
            left = left[passed]
        return turned_away % 2 == 1

    def first(self, keys: Sequence[Column]) -> Column:
        """The first of ``keys`` that is listed, else null; all rows have the same number of keys."""
        width = len(keys)

        @F.arrow_udf("int")
        def place(one: pa.Array, two: pa.Array) -> pa.Array:
            found = self.holds(*unsigned(one.flatten(), two.flatten())).reshape(-1, width)
            return pa.array(found.argmax(axis=1), pa.int32(), mask=~found.any(axis=1))

        pairs = [hashed(key) for key in keys]
        return F.get(F.array(*keys), place(F.array(*(p[0] for p in pairs)), F.array(*(p[1] for p in pairs))))


def url_parts(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path of a URL."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


class UrlList:
    """A list of ``host`` and ``path`` entries, ready to be looked up for the URLs of ``pages``."""

    def __init__(self, entries: DataFrame, pages: DataFrame):
        shapes = entries.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct()
        #: Numbers of labels and path characters of the entries: a few, as both are short.
        self.shapes = [(row["labels"], row["chars"]) for row in shapes.collect()]
        asked = pages.select(F.explode(F.array(*self._keys()) if self.shapes else F.array().cast("array<string>")).alias("key"))
        self.cascade = Cascade(entries.select(F.concat("host", "path").alias("key")), asked)

    def _keys(self) -> list[Column]:
        """What entries of each shape would have to be to fit ``host`` and ``path``, the longest first."""
        ends = {labels: F.substring_index("host", ".", -labels) for labels, _ in self.shapes}
        fits = [F.struct(F.length(ends[n]) + F.least(F.length("path"), F.lit(chars)), F.length(ends[n]), F.concat(ends[n], F.left("path", F.lit(chars))).alias("key")) for n, chars in self.shapes]
        ordered = F.sort_array(F.array(*fits), asc=False)
        return [ordered[i]["key"] for i in range(len(fits))]

    def entry(self) -> Column:
        """The entry that fits the columns ``host`` and ``path``, as one text, else null."""
        return self.cascade.first(self._keys()) if self.shapes else F.lit(None).cast("string")


def unwanted_hosts(pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """The hosts of ``pages`` whose name holds one of the words, as entries of a list."""
    marked = F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")
    return pages.where(marked).select("host", F.lit("").alias("path")).distinct()


def judged(pages: DataFrame, rules: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) with the ``rule`` that fits and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``unwanted`` has ``host`` and ``path``.
    """
    keys = rules.select(F.concat("host", "path").alias("key"), "verdict")
    listed, hosts = UrlList(rules, pages), UrlList(unwanted, pages)
    blocking = Cascade(keys.where("verdict = 'block'"), keys)
    marked = pages.withColumns({"rule": listed.entry(), "unwanted": hosts.entry()})
    blocked = F.when(F.col("rule").isNull(), F.col("unwanted").isNotNull()).otherwise(blocking.first([F.col("rule")]).isNotNull())
    return marked.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of ``pages`` with its host, path, the rule that fits and whether it is blocked."""
    host, path = url_parts("url")
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", host.alias("host"), path.alias("path"))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judged(pages, rules, unwanted_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")
