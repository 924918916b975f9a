"""Judging web addresses by a list of allowed and blocked ones.

A listed address is a host and a path, such as ``example.org/en/``. It covers that host and all
its subdomains, for every path that starts with the listed one. Of several that fit, the longest
decides; with the same text listed both ways, ``block`` wins.

Each address has a few possible listed forms: its host's endings joined with its path's beginnings,
in the shapes that the list has. A blocked Bloom filter of the list drops nearly all forms that are
not listed; an exact join removes what it lets through in error. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import without

# The filter is broadcast, so its size has a bound: this many blocks of eight 64-bit words (8 MB).
# A longer list still gives right results, as more forms reach the exact join.
MAX_BLOCKS = 1 << 17
BITS_PER_ENTRY = 16
WORDS = range(8)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, word: int) -> Column:
    """The bit that ``key`` sets in a word of its block: one in each of the eight words."""
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(1)), 6 * word).bitwiseAND(F.lit(63))
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter as rows (block, w0 to w7); blocks without an entry are left out."""
    key = F.col("key")
    bits = keys.select(_block(key, blocks).alias("block"),
                       *[_bit(key, w).alias(f"w{w}") for w in WORDS])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{w}").alias(f"w{w}") for w in WORDS])


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (the listed address that decides, or null) and verdict.

    ``listed`` has the columns address (host and path in one string) and verdict (``allow`` or
    ``block``). An address that nothing listed fits gets ``default``. A null address, or one without
    ``://``, has an empty host and path and fits nothing. Repeated rows are judged alike; columns of
    ``pages`` with the names of the new ones are replaced. An empty list judges all by ``default``.
    """
    link = F.col(url).cast("string")
    split = without(pages.withColumns({"__host": F.coalesce(host_of(link), F.lit("")),
                                       "__path": F.coalesce(path_of(link), F.lit(""))}),
                    ["host", "path", "rule", "verdict"])
    host, path = F.col("host"), F.col("path")

    address = F.col("address")
    rule_host = F.translate(F.regexp_extract(address, r"^[^/]*", 0), UPPER, LOWER)
    rules = (listed.where(F.length(rule_host) > 0)
             .select(rule_host.alias("rule_host"), F.regexp_extract(address, r"^[^/]*(.*)", 1)
                     .alias("rule_path"), "verdict")
             .select(F.concat("rule_host", "rule_path").alias("key"), "verdict",
                     _labels(F.col("rule_host")).alias("labels"),
                     F.length("rule_path").alias("path_length"))
             .groupBy("key", "labels", "path_length").agg(F.max("verdict").alias("verdict")))

    # The shapes of a list: label counts by path lengths, a handful next to its entries.
    shapes = rules.select("labels", "path_length").distinct().collect()
    count = rules.count()
    if not shapes:
        return split.withColumnsRenamed({"__host": "host", "__path": "path"}).withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    blocks = min(MAX_BLOCKS, max(1, count * BITS_PER_ENTRY // 512))
    shape_list = F.array(*[F.struct(F.lit(s.labels).alias("labels"),
                                    F.lit(s.path_length).alias("path_length")) for s in shapes])

    def fits(shape: Column) -> Column:
        return (_labels(host) >= shape.labels) & (F.length(path) >= shape.path_length)

    def form(shape: Column) -> Column:
        ending = F.call_function("substring_index", host, F.lit("."), -shape.labels)
        return F.concat(ending, F.substring(path, F.lit(1), shape.path_length))

    forms = (split.select(F.col("__host").alias("host"), F.col("__path").alias("path"))
             .where(F.length("host") > 0).distinct()
             .select("host", "path", F.explode(
                 F.transform(F.filter(shape_list, fits), form)).alias("key")))
    key = F.col("key")
    in_filter = [F.col(f"w{w}").bitwiseAND(_bit(key, w)) != 0 for w in WORDS]
    possible = (forms.withColumn("block", _block(key, blocks))
                .join(F.broadcast(bloom_blocks(rules, blocks)), "block")
                .where(_all(in_filter))
                .select("host", "path", "key"))
    decided = (possible.join(rules.select("key", "verdict"), "key")
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("key"), F.col("verdict"), key.alias("rule")))
                    .alias("best"))
               .select(F.col("host").alias("__h"), F.col("path").alias("__p"), "best"))
    return (split.join(decided, (F.col("__host") == F.col("__h")) & (F.col("__path") == F.col("__p")),
                       "left")
            .withColumns({"host": F.col("__host"), "path": F.col("__path"),
                          "rule": F.col("best.rule"),
                          "verdict": F.coalesce("best.verdict", F.lit(default))})
            .drop("__host", "__path", "__h", "__p", "best"))


def _all(conditions: list[Column]) -> Column:
    result = conditions[0]
    for condition in conditions[1:]:
        result = result & condition
    return result
