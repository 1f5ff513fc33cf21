"""Judge URLs by allow and block rules, and the rest by character models of what the rules decided."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import Scratch

# Marks put before and after each URL.
START, END = "\x02", "\x03"
# How much the next shorter context counts beside what was seen after a context, and a character never seen.
PRIOR, UNSEEN = 4.0, 1 / 256
# Letters of the URLs that are scored together.
_BLOCK = 1 << 19
# Whether a join on several columns shuffles rows again that lie together by one of them.
_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path: both empty for null or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a parent domain and starts the path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """A verdict for every URL: (page_id, host, path, rule, verdict, score).

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. A matching rule decides; its
    longest match wins. URLs without a rule are judged by two character models, one of the URLs that
    rules allow and one of those they block: smoothed Markov models of the whole URL that use, for each
    character, the longest context that was seen with it more than once. Contexts lengthen for as long as
    any repeat, so more URLs teach longer ones. ``score`` is the log-likelihood difference per
    character; from a threshold on, a URL is allowed. The threshold is the one that errs least, both
    kinds counting alike, on a fifth of the ruled URLs that the models haven't seen. Null or empty
    URLs are judged like any other. Without ruled URLs of both kinds, every score is 0 and allows.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = url_parts(F.col("url"))
    url = F.coalesce("url", F.lit(""))
    ruled = pages.select("page_id", url.alias("url"), host.alias("host"), path.alias("path"), F.crc32(url).alias("fold"))
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = scratch.write(ruled.withColumns({"allowed": F.col("rule").isin(list(allow)), "row": F.monotonically_increasing_id()}), "ruled")
    levels = _models(_spelt(ruled.where("rule is not null and fold % 5 <> 0")).select("allowed", "letters"), scratch)
    scores = _scores(ruled, levels, scratch) if levels else ruled.select("row", F.lit(0.0).alias("score"))
    judged = scratch.write(ruled.drop("url").join(scores, "row"), "scored")
    least = _threshold(judged.where("rule is not null and fold % 5 = 0"))
    verdict = F.when(F.coalesce("allowed", F.col("score") >= least), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def _spelt(urls: DataFrame) -> DataFrame:
    return urls.withColumn("letters", F.split(F.concat(F.lit(START), "url", F.lit(END)), ""))


def _scores(ruled: DataFrame, levels: dict[int, DataFrame], scratch: Scratch) -> DataFrame:
    """The mean logarithm by which the models differ on a URL's letters, each after the longest context seen: (row, score).

    A gram's ``gain`` is what it adds to the shorter one, so a letter's value is the sum over all its grams that the models have.
    URLs share most grams: a block of URLs asks the models for each of its grams once, and the answers are shuffled to the
    block. Its letters are spelt out there and never shuffled.
    """
    blocks = ruled.agg(F.sum(F.length("url"))).first()[0] // _BLOCK + 1
    model = reduce(DataFrame.unionAll, [level.select("gram", "gain") for level in levels.values()])
    spelt = _spelt(ruled.select("row", "url", F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block")).repartition(blocks, "block"))
    places = [F.when(F.size("letters") >= n, F.transform(F.sequence(F.lit(max(2, n)), F.size("letters")), lambda at: _gram(at, n))) for n in levels]
    grams = spelt.select("block", "row", (F.size("letters") - 1).alias("n"), F.explode(F.flatten(F.array_compact(F.array(*places)))).alias("gram"))
    found = grams.select("block", "gram").distinct().join(model, "gram").repartition(blocks, "block")
    each = grams.join(found.hint("shuffle_hash"), ["block", "gram"], "left").groupBy("block", "row", "n").agg(F.sum("gain").alias("gain"))
    conf = ruled.sparkSession.conf
    before = conf.get(_ALL_KEYS)
    conf.set(_ALL_KEYS, "false")
    try:
        return scratch.write(each.select("row", (F.coalesce("gain", F.lit(0.0)) / F.col("n")).alias("score")), "scores")
    finally:
        conf.set(_ALL_KEYS, before)


def _gram(at: Column, n: int) -> Column:
    """A key for the ``n`` letters up to place ``at``."""
    return F.xxhash64(F.slice("letters", at - (n - 1), F.lit(n)))


def _models(learnt: DataFrame, scratch: Scratch) -> dict[int, DataFrame]:
    """By length, the grams seen more than once: (gram, pa, pb, gain).

    ``pa`` and ``pb`` are the probabilities of a gram's last letter after the others in allowed and in
    blocked URLs, ``gain`` is by how much the logarithm of their quotient exceeds that of the gram one length shorter.
    Lengths grow by one up to 6 and double then.
    """
    kinds = learnt.agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).first()
    levels: dict[int, DataFrame] = {}
    n, before = 1, 0
    while all(kinds):
        places = F.when(F.size("letters") >= max(2, n), F.sequence(F.lit(max(2, n)), F.size("letters")))
        grams = learnt.select("allowed", F.explode(F.transform(places, lambda at: F.struct(
            _gram(at, n).alias("gram"), _gram(at - 1, n - 1).alias("context"), _gram(at, before).alias("shorter")))).alias("g"))
        counts = grams.groupBy("g.gram", "g.context", "g.shorter").agg(
            F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b"))
        # One row for each letter that follows a context.
        after = Window.partitionBy("context")
        seen = counts.withColumns({"all_a": F.sum("a").over(after), "all_b": F.sum("b").over(after)}).where("a + b > 1")
        if levels:
            seen = seen.join(levels[before].select(F.col("gram").alias("shorter"), F.col("pa").alias("less_a"), F.col("pb").alias("less_b")), "shorter")
        else:
            seen = seen.withColumns({"less_a": F.lit(UNSEEN), "less_b": F.lit(UNSEEN)})
        level = seen.select("gram", "less_a", "less_b", *[
            ((F.col(x) + PRIOR * F.col(f"less_{x}")) / (F.col(f"all_{x}") + PRIOR)).alias(f"p{x}") for x in "ab"])
        gain = F.log("pa") - F.log("pb") - (F.log("less_a") - F.log("less_b"))
        level = scratch.write(level.select("gram", "pa", "pb", gain.alias("gain")), f"letters-{n}")
        if level.isEmpty():
            break
        levels[n] = level
        n, before = n + 1 if n < 6 else 2 * n, n
    return levels


def _threshold(held_out: DataFrame) -> float:
    """The score from which on to allow, from a histogram of 1,001 steps at most."""
    step = F.greatest(F.lit(-500), F.least(F.lit(500), F.floor(F.col("score") * 100))).cast("int")
    rows = sorted(held_out.groupBy(step.alias("step")).agg(
        F.count_if("allowed"), F.count_if(~F.col("allowed"))).collect())
    good, bad = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not good or not bad:
        return 0.0
    best, least, lost, caught, before = 1.0, rows[0][0], 0, 0, rows[0][0]
    for step, allowed, blocked in rows:
        error = lost / good + 1 - caught / bad
        if error < best:
            best, least = error, (before + step + 1) / 2  # halfway between the scores it parts
        lost, caught, before = lost + allowed, caught + blocked, step
    return least / 100
