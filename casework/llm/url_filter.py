"""URL filtering by rules first and character language models for the rest.

A rule allows or blocks a host with all its subdomains below a path; the longest
fitting rule decides.  URLs that rules decide are the examples from which two
character models learn, one of allowed and one of blocked URLs.  Each model mixes
contexts of up to ``ORDER`` characters: the longer context counts as far as it was
seen, the shorter ones fill the rest.  Any other URL is blocked when the log-likelihood
ratio of the two models, divided by the URL's length, passes a threshold calibrated on
a fifth of the examples that the counts leave out.

N-gram counts cover all examples and lie in a Spark table that grows with them, keyed by
the n-gram itself.  The last character of a window of ``ORDER`` + 1 is rated once for each
distinct window, and a URL's ratio is the mean over its windows.
A NULL URL, or one without ``://``, has an empty host and path; an empty text is
allowed, as is every URL when the examples lack one of the two verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.llm.skew import with_group_facts
from casework.session import staged

ORDER = 4
#: How much evidence a shorter context counts for.
SMOOTHING = 2.0
CHARACTERS = 128
#: Width of a histogram step when calibrating, and the largest ratio that it tells apart.
STEP, LARGEST = 0.01, 5.0
VERDICTS = ("allow", "block")


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """What follows the first ``://``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def windows(url: Column) -> Column:
    """Each character of a URL, and its end, with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\x00" * ORDER), F.lower(url), F.lit("\x01"))
    return F.transform(F.sequence(F.lit(1), F.length(padded) - ORDER), lambda at: F.substring(padded, at, F.lit(ORDER + 1)))


def window_ratios(counts: DataFrame) -> DataFrame:
    """(window, uses, ratio): how much likelier blocked URLs make each window's last character, as a logarithm.

    ``counts`` has each window once, with its uses and its number in allowed and blocked examples.
    """
    rated = counts
    chances = {verdict: F.lit(1 / CHARACTERS) for verdict in VERDICTS}
    for order in range(ORDER + 1):
        for name, length in ((f"context{order}", order), (f"ngram{order}", order + 1)):
            key = F.substring("window", ORDER + 1 - order, length)
            seen = (counts.filter("allow + block > 0").groupBy(key.alias(name))
                    .agg(*(F.sum(verdict).alias(f"{name}_{verdict}") for verdict in VERDICTS)))
            # Up to two characters there are few keys, and some belong to very many windows.
            rated = rated.withColumn(name, key).join(F.broadcast(seen) if length <= 2 else seen, name, "left").drop(name)
        for verdict in VERDICTS:
            ngram, context = (F.coalesce(f"{name}{order}_{verdict}", F.lit(0)) for name in ("ngram", "context"))
            rated = rated.withColumn(f"chance{order}_{verdict}", (ngram + SMOOTHING * chances[verdict]) / (context + SMOOTHING))
            chances[verdict] = F.col(f"chance{order}_{verdict}")
    return rated.select("window", "uses", (F.log(chances["block"]) - F.log(chances["allow"])).alias("ratio"))


def with_ratios(urls: DataFrame) -> DataFrame:
    """``urls``, each once, with their ``block_ratio``; those with a verdict that are not ``left_out`` are the examples."""
    number = lambda verdict: F.sum(F.when((F.col("verdict") == verdict) & ~F.col("left_out"), F.col("copies")).otherwise(0)).alias(verdict)
    parts = urls.select(F.xxhash64("url").alias("url_key"), "verdict", "left_out", "copies", F.explode(windows(F.col("url"))).alias("window"))
    counts = staged(parts.groupBy("window").agg(F.count("*").alias("uses"), *map(number, VERDICTS)), "url-ngrams")
    ratios = staged(window_ratios(counts), "url-windows")
    means = (with_group_facts(parts.select("url_key", "window"), ratios, "window", "uses")
             .groupBy("url_key").agg(F.round(F.avg("ratio"), 9).alias("block_ratio")))
    return urls.withColumn("url_key", F.xxhash64("url")).join(means, "url_key").drop("url_key")


def calibrated(examples: DataFrame) -> float:
    """The threshold with the best mean accuracy over both verdicts on held-out examples."""
    step = F.round(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.col("block_ratio"))) / STEP).cast("int")
    counts = examples.groupBy(step.alias("step"), "verdict").agg(F.sum("copies").alias("copies")).collect()
    steps = np.arange(-round(LARGEST / STEP), round(LARGEST / STEP) + 2)
    found = {verdict: np.zeros(len(steps)) for verdict in ("allow", "block")}
    for row in counts:
        found[row["verdict"]][row["step"] - steps[0]] = row["copies"]
    allowed = np.cumsum(found["allow"]) / max(1, found["allow"].sum())
    blocked = np.cumsum(found["block"][::-1])[::-1] / max(1, found["block"].sum())
    accuracy = allowed[:-1] + blocked[1:]
    best = np.flatnonzero(accuracy >= accuracy.max() - 1e-9)  # of equally good thresholds, the middle one
    return float((steps[best[len(best) // 2]] + 0.5) * STEP)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: (id, host, path, rule, verdict, block_ratio)."""
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    decided = parsed.withColumn("decided", fitting_rule(rules, F.col("host"), F.col("path")))
    urls = staged(decided.filter("url <> ''").groupBy("url").agg(F.first("decided.verdict").alias("verdict"), F.count("*").alias("copies"))
                  .withColumn("left_out", F.pmod(F.xxhash64("url"), F.lit(5)) == 0), "urls")
    rated = staged(with_ratios(urls), "rated-urls")
    both = urls.filter("verdict is not null and not left_out").select("verdict").distinct().count() == len(VERDICTS)
    threshold = calibrated(rated.filter("verdict is not null and left_out")) if both else float("inf")
    ratio = F.coalesce("block_ratio", F.lit(0.0))
    learned = F.when(ratio > threshold, "block").otherwise("allow")
    return with_group_facts(decided, rated.select("url", "copies", "block_ratio"), "url", "copies").select(
        id_col, "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", learned).alias("verdict"), ratio.alias("block_ratio"))
