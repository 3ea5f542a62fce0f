"""Allowing and blocking URLs by pattern rules, indexed by their rarest literal token.

A rule is a regular expression over host and path with the literal tokens that
any match must contain.  Each rule is filed under the one of its tokens that the
fewest URLs have.  A URL's own tokens fetch the rules filed under them, and only
those rules' expressions are run, so the work hardly grows with the number of
rules.

Site rules name a host and the beginning of a path (``example.net/en/``); they
cover the host's subdomains, and of those that fit a URL the longest decides.
Without one, a URL is blocked if a word rule matches, else allowed.

Everything runs as DataFrame expressions.  A null URL, or one without ``://``,
has an empty host and path and is allowed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.llm.contamination import lower_ascii, stored

_NO_TOKEN = "[^0-9a-z]+"
SITE, WORD = 1, 0

#: Words in a host or path that mark adverts, tracking, gambling, adult content or pill shops.
BLOCKED_WORDS = (
    "ads-track", "adserver", "doubleclick", "adult", "casino", "casino-win", "poker", "jackpot", "slots", "porn", "xxx",
    "sex-cam", "escort", "cheap-pills", "viagra", "cialis", "warez", "torrent", "payday-loan",
)


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; ``tokens`` are the literals that every match contains."""

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    kind: int


def _tokens(text: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(t for t in re.split(_NO_TOKEN, text.lower()) if t))


def site_rule(site: str, action: str) -> Rule:
    """``host/path``: the host with its subdomains, and paths that begin with the given one."""
    host, slash, path = site.partition("/")
    begun = re.sub(r"[0-9A-Za-z]+$", "", path)  # the last token may go on in the URL
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path) if slash else '(?:/|$)'}"
    return Rule(site, action, pattern, _tokens(f"{host}/{begun}"), SITE)


def word_rule(word: str, action: str = "block") -> Rule:
    """A word of a host or path, between other characters than letters and digits."""
    pattern = rf"(?i)(?:^|[^0-9a-z]){re.escape(word)}(?:[^0-9a-z]|$)"
    return Rule(word, action, pattern, _tokens(word), WORD)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path, both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(__url, locate('://', __url) + 3)"))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def rule_index(spark: SparkSession, rules: list[Rule], tokens: DataFrame) -> DataFrame:
    """The rules with the token each is filed under: the rarest among ``tokens`` (one row for each URL and token)."""
    table = spark.createDataFrame(
        [(r.name, r.action, r.pattern, list(r.tokens), r.kind) for r in rules],
        "rule string, action string, pattern string, tokens array<string>, kind int",
    )
    table = stored(table, "url-rules")
    literals = stored(table.select(F.explode("tokens").alias("token")).distinct(), "rule-tokens")
    counts = tokens.join(literals, "token").groupBy("token").count()
    filed = table.select("*", F.explode("tokens").alias("token")).join(counts, "token", "left")
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")
    return stored(filed.groupBy("rule", "action", "pattern", "kind").agg(rarest), "url-rule-index")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the deciding site rule), ``verdict`` and ``matched`` (the rule behind the verdict).

    Among rules of equal length that fit, allowing comes first, then the name's
    order.  Every rule must have a literal token.
    """
    if idle := [r.name for r in rules if not r.tokens]:
        raise ValueError(f"rules without a literal token: {idle}")
    host, path = host_and_path(F.col("__url"))
    sites = pages.select(F.col(url).alias("__url")).select(host.alias("host"), path.alias("path")).distinct()
    sites = stored(sites.select("host", "path", F.concat("host", "path").alias("place")), "sites")
    tokens = sites.select("host", "path", "place", F.explode(F.array_distinct(F.split(F.lower("place"), _NO_TOKEN))).alias("token"))
    index = rule_index(pages.sparkSession, rules, tokens.select("token"))
    fits = tokens.join(index, "token").where(F.regexp(F.col("place"), F.col("pattern")))
    site, allows = F.col("kind") == SITE, F.col("action") == "allow"
    order = F.struct("kind", F.when(site, F.length("rule")).otherwise(0), allows, "rule")
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action", "kind"), order).alias("__best"))
    judged = pages.drop("host", "path", "rule", "verdict", "matched").withColumn("__url", F.col(url))
    judged = judged.withColumns({"host": host, "path": path}).drop("__url").join(best, ["host", "path"], "left")
    return judged.select(
        *(c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "matched")),
        "host",
        "path",
        F.when(F.col("__best.kind") == SITE, F.col("__best.rule")).alias("rule"),
        F.coalesce("__best.action", F.lit("allow")).alias("verdict"),
        F.col("__best.rule").alias("matched"),
    )
