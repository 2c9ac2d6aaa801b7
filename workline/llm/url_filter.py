"""Blocking and allowing pages by URL rules, and by where their hosts stand in the link graph.

Rules settle what they fit.  For the rest, trust flows from allowed hosts along links, and
distrust flows from blocked hosts against them, to whoever links there: two personalised
PageRanks over host-to-host links, run as joins and sums in Spark.  A host that many link
to passes little on to each of them, so scores are judged by their part in what the same
ranking brings a host when it starts from all hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.llm.storage import stored

#: Default rules: host and path start, with their verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Share of a host's score that it passes on along its links.
DAMPING = 0.85
#: The ranking ends when no score moves by more than this part of itself, or after so many rounds.
TOLERANCE, ROUNDS = 1e-3, 20
#: A host is blocked if at least this part of its score against the links comes from blocked hosts, and a smaller part of its score along them from allowed ones.
DISTRUST = 0.5
#: Part of a host's pages that rules must judge alike to make the host a starting point.
MAJORITY = 0.5

#: A link to follow, with its host.  Comments and scripts match first and have none.
LINK = r"""(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: pages of one host that link to another host."""
    return (pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("to"))
             .select("source", _lower(F.col("to")).alias("target")).where("source <> target and source <> '' and target <> ''")
             .groupBy("source", "target").agg(F.count("*").alias("n")))


def _shares(links: DataFrame) -> DataFrame:
    """Links with the share of the source's score that each passes on; the shares of a source add up to 1."""
    total = links.groupBy("kind", "source").agg(F.sum("n").alias("all"))
    return links.join(total, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("all")).alias("share"))


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``kind, host, score, part``: personalised PageRank of ``seeds (kind, host)`` for trust and distrust.

    ``links (source, target, n)`` are followed for trust and reversed for distrust.
    ``part`` divides the score by what the host gets when all hosts are seeds; what a host
    starts with counts only if it is a seed.  Hosts without a score are left out.
    """
    ways = stored(_shares(links.select(F.lit("trust").alias("kind"), "source", "target", "n").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "n"))), "host-links")
    own, none = F.lit(1 - DAMPING), F.lit(0.0)
    hosts = ways.select("kind", F.explode(F.array("source", "target")).alias("host")).select("kind", "host", none.alias("own"))
    # ``sent`` and ``all_sent`` have what came along links, from the seeds and from all hosts.
    start = stored(seeds.select("kind", "host", own.alias("own")).unionAll(hosts).groupBy("kind", "host").agg(F.max("own").alias("own")), "seeds")
    now = start.select("*", none.alias("sent"), none.alias("all_sent"))
    for _ in range(ROUNDS):
        passed = (now.withColumnRenamed("host", "source").join(ways, ["kind", "source"])
                  .select("kind", F.col("target").alias("host"), none.alias("own"), (DAMPING * (F.col("own") + F.col("sent")) * F.col("share")).alias("sent"),
                          (DAMPING * (own + F.col("all_sent")) * F.col("share")).alias("all_sent"), none.alias("old"), none.alias("all_old")))
        after = stored(passed.unionAll(now.select("kind", "host", "own", none, none, "sent", "all_sent")).groupBy("kind", "host")
                       .agg(*(F.sum(c).alias(c) for c in ("own", "sent", "all_sent", "old", "all_old"))), "host-scores")
        change = lambda new, old: F.when(F.col(new) > 0, F.abs(F.col(new) - F.col(old)) / F.col(new)).otherwise(0.0)
        moved = after.agg(F.max(F.greatest(change("sent", "old"), change("all_sent", "all_old")))).first()[0]
        now = after.drop("old", "all_old")
        if moved is None or moved <= TOLERANCE:
            break
    score = F.col("own") + F.col("sent")
    return now.where(score > 0).select("kind", "host", score.alias("score"), (score / (F.col("own") + F.col("all_sent"))).alias("part"))


def url_verdicts(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    A rule fits its host and all subdomains where the path starts with the rule's; the
    longest wins, and of equally long ones the last by name.  Pages that no rule fits are
    blocked if the part of blocked hosts in their host's standing reaches ``DISTRUST`` and
    exceeds that of allowed hosts, else allowed.  URLs that are null or lack ``://`` have an empty host and path and are allowed.
    Null pages have no links.
    """
    spark = pages.sparkSession
    rules = RULES if rules is None else rules
    listed = spark.createDataFrame([(*rule.partition("/")[::2], rule, verdict) for rule, verdict in rules.items()],
                                   "rule_host string, start string, rule string, verdict string")
    part = lambda k: F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", k), F.lit(""))
    placed = pages.select("page_id", "url", "html").withColumns({"host": _lower(part(1)), "path": part(2)})
    seen = stored(placed.select("page_id", "host", "path"), "urls")
    links = stored(host_links(placed), "links")

    labels = F.split("host", r"\.")
    fitting = (seen.select("host").distinct().withColumn("rule_host", F.explode(F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))))
        .join(listed, "rule_host").groupBy("host")
        .agg(F.collect_list(F.struct(F.length("rule").alias("n"), "rule", F.concat(F.lit("/"), "start").alias("start"), "verdict")).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    judged = stored(seen.join(stored(fitting, "host-rules"), "host", "left").withColumn("best", best)
                    .select("page_id", "host", "path", "best.rule", "best.verdict"), "judged")
    share = lambda verdict: F.avg(F.when(F.col("verdict") == verdict, 1.0).otherwise(0.0))
    seeds = (judged.groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
             .select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "part"))
             .where(F.col("part") > MAJORITY))
    scored = propagated(links, seeds).groupBy("host").agg(*(
        F.coalesce(F.max(F.when(F.col("kind") == k, F.col(c))), F.lit(0.0)).alias(name)
        for k in ("trust", "distrust") for c, name in (("score", k), ("part", f"{k}_part"))))
    return (judged.join(stored(scored, "scores"), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(
                (F.col("distrust_part") >= DISTRUST) & (F.col("distrust_part") > F.col("trust_part")), "block").otherwise("allow")).alias("verdict"),
                F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by URL rules and the standing of its host among links."""
    return url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"))
