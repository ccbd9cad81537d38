"""Allowing and blocking URLs by given rules and by mined association rules.

A rule names a host and a path; it fits the host with all its subdomains where
the path starts with the rule's, and the longest rule that fits decides.

URLs that no rule fits are judged by association rules.  FP-growth mines the
combinations of URL tokens that come with a verdict; URLs without a verdict
take part, so a combination that many undecided URLs share says little.  Rules
of enough support and confidence are kept as an inverted index from token to
rule, and a URL matches the rules all of whose tokens it has.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.005, 0.8
#: URLs that a rule must hold for at least, however small the table.
LEAST_URLS = 5


def url_host(url: Column) -> Column:
    """What follows ``://`` up to the path, query or fragment, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``rule, verdict`` of the longest rule that fits; NULL if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: each label of the host, each word of the path; numbers count as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"),
                        lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"^\p{N}+$", "#")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.isin("host:", "path:"))))


def mine_rules(
    urls: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE
) -> DataFrame:
    """Association rules ``tokens, verdict, confidence, support`` from ``urls`` (``tokens``, ``verdict`` or NULL).

    Support is a share of the URLs with tokens.  Mining lists every combination
    of frequent tokens in a URL, so it gets only those tokens that a rule of
    several can need: they are frequent with some verdict, but also occur
    without it.  A token that always comes with one verdict is a rule by
    itself, which no longer rule can outdo.
    """
    sets = urls.where(F.size("tokens") > 0).groupBy("tokens", "verdict").agg(F.count(F.lit(1)).alias("n"))
    sets = reliable_checkpoint(sets.withColumn("set", F.xxhash64("tokens", "verdict")), "token_sets")
    found = sets.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    least = max(LEAST_URLS, least_support * found)
    with_verdict = sets.select(F.explode("tokens").alias("token"), "verdict", "n", "set").groupBy("token", "verdict").agg(
        F.sum("n").alias("n"), F.expr("bit_xor(set)").alias("a"), F.expr("sum(CAST(set AS DECIMAL(38,0)))").alias("b"))
    tokens = with_verdict.groupBy("token").agg(
        F.max(F.when(F.col("verdict").isNotNull(), F.struct("n", "verdict"))).alias("most"),
        F.sum("n").alias("n"), F.expr("bit_xor(a)").alias("a"), F.sum("b").alias("b")).where(F.col("most.n") >= least)
    # Tokens of the same URLs are one item, named after the smallest.
    items = reliable_checkpoint(tokens.groupBy("n", "a", "b", "most").agg(F.array_sort(F.collect_set("token")).alias("tokens")).select(
        F.col("tokens")[0].alias("item"), F.col("tokens").alias("stands_for"), "n", "most"), "url_items")
    alone = items.where("most.n = n").select(
        F.col("stands_for").alias("tokens"), "most.verdict", F.lit(1.0).alias("confidence"), (F.col("n") / F.lit(found)).alias("support"))
    mixed = items.where("most.n < n").select("item", "stands_for")
    baskets = (
        sets.select("set", "n", "verdict", F.explode("tokens").alias("item")).join(mixed.select("item"), "item")
        .groupBy("set", "n", "verdict").agg(F.collect_set("item").alias("items"))
    )
    mark = F.array_compact(F.array(F.concat(F.lit("verdict:"), "verdict")))
    baskets = reliable_checkpoint(
        baskets.select(F.concat("items", mark).alias("items"), F.explode(F.expr("sequence(1, n)"))).select("items"), "baskets")
    rows = baskets.count()
    if not rows:
        return alone
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / rows), minConfidence=least_confidence).fit(baskets)
    target = F.col("consequent")[0]
    rules = model.associationRules.where(target.startswith("verdict:")).select(
        F.monotonically_increasing_id().alias("rule"), "antecedent", F.substring_index(target, ":", -1).alias("verdict"), "confidence",
        (F.col("support") * F.lit(rows / found)).alias("support"))
    rules = reliable_checkpoint(rules, "url_rules")
    return rules.select("*", F.explode("antecedent").alias("item")).join(mixed, "item").groupBy("rule", "verdict", "confidence", "support").agg(
        F.array_sort(F.flatten(F.collect_list("stands_for"))).alias("tokens")).select("tokens", "verdict", "confidence", "support").unionByName(alone)


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, verdict`` for the distinct token sets that some rule matches; the most confident rule decides."""
    index = rules.select(
        F.explode("tokens").alias("token"), F.col("tokens").alias("rule"), F.size("tokens").alias("n"),
        F.struct("confidence", "support", F.size("tokens").alias("n"), "verdict").alias("strength"),
    )
    return (
        token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .groupBy("tokens", "rule", "n", "strength").agg(F.count(F.lit(1)).alias("hits")).where("hits = n")
        .groupBy("tokens").agg(F.max("strength").alias("strength")).select("tokens", "strength.verdict")
    )


def judge_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, replacing columns of these names.

    ``rule`` is the given rule that decided, like ``net/fr/``, or NULL where
    the mined rules did; what they do not match gets ``default``.  NULL URLs
    and those without ``://`` have an empty host and path.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "tokens", "given")]
    judged = (
        pages.select(*kept, url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
        .withColumn("given", longest_rule(F.col("host"), F.col("path"), rules))
        .withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    )
    baskets = reliable_checkpoint(judged.select("tokens", F.col("given.verdict").alias("verdict")), "url_tokens")
    if baskets.isEmpty():
        matched = baskets
    else:
        matched = match_rules(baskets.where("verdict IS NULL").select("tokens").distinct(), mine_rules(baskets))
    mined = reliable_checkpoint(matched.withColumnRenamed("verdict", "_mined"), "mined_verdicts")
    return judged.join(mined, "tokens", "left").select(
        *kept, "host", "path", F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", "_mined", F.lit(default)).alias("verdict"),
    )
