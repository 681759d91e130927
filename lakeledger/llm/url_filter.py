"""Judging urls by rules and by a list of hosts held in a cascade of Bloom filters.

A Bloom filter never misses a listed host but also passes some others.  As all
hosts of the corpus are known, those can be found: a second filter holds them,
a third the listed hosts that the second passes, and so on until a level passes
nothing wrong.  Asking the levels in turn then gives the exact answer for every
host of the corpus, from a few bits per listed host that travel with the tasks;
no page is joined with anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.session import reliable_checkpoint

#: Bits for each key of a level, and how many of them a key sets.
BITS_PER_KEY, PROBES = 12, 4
#: Most 64-bit words in a level (32 MB).  A longer list is looked up by a join instead.
MOST_WORDS = 1 << 22

#: A rule fits a host with its subdomains, and urls whose path starts with the rule's: (host, path, verdict).
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _places(key: Column, words: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * PROBES + i)), F.lit(words * 64)) for i in range(PROBES)]


def _passes(filter_words: Column, key: Column, words: int, level: int) -> Column:
    """Whether all bits of ``key`` are set."""
    tests = [F.getbit(F.get(filter_words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in _places(key, words, level)]
    return reduce(Column.__and__, tests)


def _encode(keys: DataFrame, words: int, level: int) -> DataFrame:
    """One row with the words of a Bloom filter that holds ``keys(key)``."""
    at = F.explode(F.array(*_places(F.col("key"), words, level)))
    bits = keys.select(at.alias("at")).select(F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, int(at % 64))").alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    whole = bits.union(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return whole.agg(F.transform(F.sort_array(F.collect_list(F.struct("word", "bits"))), lambda w: w["bits"]).alias("words"))


class FilterCascade:
    """The exact membership test of a list among known keys."""

    def __init__(self, levels: list[tuple[DataFrame, int]]):
        self.levels = levels

    @classmethod
    def build(cls, keys: DataFrame) -> FilterCascade | None:
        """Encode ``keys(key, listed)``, all keys there are; None if a level would be too large."""
        levels: list[tuple[DataFrame, int]] = []
        inside, outside = keys.filter("listed").select("key"), keys.filter("not listed").select("key")
        while count := inside.count():
            level, words = len(levels), count * BITS_PER_KEY // 64 + 1
            if words > MOST_WORDS:
                return None
            encoded = reliable_checkpoint(_encode(inside, words, level))
            levels.append((encoded, words))
            wrong = reliable_checkpoint(outside.filter(_passes(encoded.scalar(), F.col("key"), words, level)))
            inside, outside = wrong, inside
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Whether a known key is listed: the number of levels it passes in a row is odd."""
        answer = F.lit(False)
        for level in reversed(range(len(self.levels))):
            encoded, words = self.levels[level]
            answer = _passes(encoded.scalar(), key, words, level) & ~answer
        return answer


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, listed: Column, rules: Sequence[Rule] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``.

    ``listed`` says of a column ``key`` with a host whether it is to be blocked;
    it is asked once per distinct host.  The longest fitting rule decides, else
    the list.  A url that is null or has no ``://`` has neither host nor path
    and is allowed, unless a rule fits it.  Repeated rows are judged alike.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    hosts = split.filter("host <> ''").select(F.col("host").alias("key")).distinct()
    keys = reliable_checkpoint(hosts.withColumn("listed", F.coalesce(listed, F.lit(False))))
    cascade = FilterCascade.build(keys)
    if cascade is None:
        named = keys.filter("listed").select(F.col("key").alias("host"), F.lit(True).alias("blocked"))
        split = split.join(named, "host", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    else:
        split = split.withColumn("blocked", cascade.contains(F.col("host")) & (F.col("host") != ""))
    judged = split.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fits.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"))
