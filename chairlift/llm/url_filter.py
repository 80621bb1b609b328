"""Allow or block web addresses by host rules and by a list of addresses.

Listed addresses are compared in a canonical form. A blocked Bloom filter (one
64-bit word per block, four bits per address) of fixed size is broadcast and
passes the few possible hits on to an exact join with the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairlift.llm.text import lower_ascii

BLOCKS = 1 << 16
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters that name a visit, not a page.
TRACKING = r"^(utm_[^=]*|ref|fbclid|gclid|sessionid|sid)(=.*)?$"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """An address without scheme, ``www.``, usual port, final slash, fragment and tracking parameters; the rest sorted."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)?$", "")
    query = F.substring(F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit("")), 2, 1 << 30)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _bits(address: Column) -> Column:
    """The address's four bits in its block's 64-bit word."""
    h = F.xxhash64(address, F.lit(1))
    return reduce(lambda a, b: a.bitwiseOR(b), [
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftrightunsigned(h, 8 * i), F.lit(64)).cast("int"))
        for i in range(4)])


def _block(address: Column) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(BLOCKS)).cast("int")


def listed(addresses: DataFrame, of: DataFrame) -> DataFrame:
    """`addresses` (with a column ``address``) and whether each is among the column ``address`` of `of`."""
    of = of.select("address").where("address is not null").distinct()
    words = of.groupBy(_block(F.col("address")).alias("block")).agg(F.bit_or(_bits(F.col("address"))).alias("word"))
    # At most BLOCKS rows of two numbers, however long the list is.
    tried = addresses.withColumn("block", _block(F.col("address"))).join(F.broadcast(words), "block", "left")
    bits = _bits(F.col("address"))
    possible = F.coalesce(F.col("word").bitwiseAND(bits) == bits, F.lit(False))
    tried = tried.withColumn("possible", possible).drop("block", "word")
    sure = tried.where(~F.col("possible")).withColumn("listed", F.lit(False))
    hits = (tried.where("possible").join(of.withColumn("found", F.lit(True)), "address", "left")
            .withColumn("listed", F.coalesce("found", F.lit(False))).drop("found"))
    return sure.unionByName(hits).drop("possible")


def match_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (``host/path``) that fits the host or a parent domain and the path's start."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judge_urls(pages: DataFrame, rules: dict[str, str], blocklist: DataFrame,
               url: str = "url", key: str = "page_id") -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of `pages`.

    `rules` maps ``host/path`` to "allow" or "block"; the longest that fits
    decides. Other addresses are blocked if `blocklist` (a column ``url``) holds
    the same canonical address. A null address, or one without ``://``, has an
    empty host and path, fits no rule and is never listed. Repeated rows are
    judged alike.
    """
    has_host = lambda c: F.when(c.contains("://"), canonical(c))
    pages = pages.select(pages[key].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"),
                         has_host(pages[url]).alias("address"))
    marked = listed(pages, blocklist.select(has_host(F.col("url")).alias("address")))
    rule = match_rule(F.col("host"), F.col("path"), list(rules))
    verdict = reduce(lambda out, r: F.when(F.col("rule") == r[0], r[1]).otherwise(out), rules.items(),
                     F.when(F.col("listed"), "block").otherwise("allow"))
    return marked.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "listed")
