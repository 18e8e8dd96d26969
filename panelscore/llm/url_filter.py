"""URL filter: reviewed rules first, then trust and distrust spread over the links between hosts.

A rule allows or blocks a host, its subdomains and the paths under a prefix; the
longest rule that fits a url decides. Hosts that rules allow are seeds of trust,
hosts that they block are seeds of distrust. Trust follows links forward (a
trusted host vouches for what it links to), distrust follows them backward (who
links to a blocked host is suspect). As a score is split over all links of the host
that it comes from, it is judged as a share of what would have reached the host if
every host were a seed. A host whose share of distrust exceeds its share of trust
by more than the threshold is blocked.

Nulls: a null url, or one without "://", has an empty host and path, fits no rule
and is allowed unless its host "" has gathered distrust. Null html has no links.
Repeated rows are judged alike, each on its own row. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


REVIEWED_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null where none fits."""
    tests = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*tests)


def spread_trust(hosts: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int = 10) -> DataFrame:
    """Personalised PageRank of trust along links and of distrust against them.

    hosts: host, trust, distrust (the seeds). links: source, target, n. Returns
    host, trust, distrust in units of a lone seed's own score, and trust_share and
    distrust_share: the seed itself, or what arrived as a share of what would have
    with every host a full seed, whichever is more. Both run as one rank over a
    doubled graph, one join and one grouping per round.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("total"))
    into = links.groupBy("target").agg(F.sum("n").alias("total"))
    forward = links.join(out, "source").select(
        F.lit(True).alias("good"), F.col("source").alias("host"), F.col("target").alias("to"), (F.col("n") / F.col("total")).alias("share")
    )
    backward = links.join(into, "target").select(
        F.lit(False).alias("good"), F.col("target").alias("host"), F.col("source").alias("to"), (F.col("n") / F.col("total")).alias("share")
    )
    edges = stored(forward.unionByName(backward))
    given = hosts.select("host", F.explode(F.create_map(F.lit(True), "trust", F.lit(False), "distrust")).alias("good", "seed")).where("seed > 0")
    linked = edges.select(F.explode(F.array("host", "to")).alias("host"), "good").distinct().withColumn("seed", F.lit(0.0))
    nothing = F.lit(0.0)
    seeds = stored(given.unionByName(linked).groupBy("host", "good").agg(F.sum("seed").alias("seed")).withColumns({"got": nothing, "most": nothing}))
    rank = seeds
    for turn in range(rounds if not edges.isEmpty() else 0):
        weight = F.col("share") * damping
        passed = rank.join(edges, ["host", "good"]).select(
            F.col("to").alias("host"), "good", nothing.alias("seed"), ((F.col("seed") + F.col("got")) * weight).alias("got"), ((1 + F.col("most")) * weight).alias("most")
        )
        rank = seeds.unionByName(passed).groupBy("host", "good").agg(*[F.sum(c).alias(c) for c in ("seed", "got", "most")])
        if turn % 5 == 4:
            rank = stored(rank)
    score = F.col("seed") + F.col("got")
    share = F.greatest("seed", F.when(F.col("most") > 0, F.col("got") / F.col("most")).otherwise(0.0))
    return rank.groupBy("host").agg(*[
        F.sum(F.when(F.col("good") == good, value).otherwise(0.0)).alias(name)
        for name, good, value in (("trust", True, score), ("distrust", False, score), ("trust_share", True, share), ("distrust_share", False, share))
    ])


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = REVIEWED_RULES, threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for every page."""
    parsed = pages.select("page_id", "url", "html").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    hosts = ruled.groupBy("host").agg(
        F.avg(F.when(F.col("fit.verdict") == "allow", 1.0).otherwise(0.0)).alias("trust"),
        F.avg(F.when(F.col("fit.verdict") == "block", 1.0).otherwise(0.0)).alias("distrust"),
    )
    targets = F.regexp_extract_all(F.translate("html", UPPER, LOWER), F.lit(LINK), F.lit(1))
    links = parsed.select(F.col("host").alias("source"), F.explode(targets).alias("target")).where("source != target")
    links = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    scores = spread_trust(hosts, links)
    judged = ruled.select("page_id", "host", "path", "fit").join(scores, "host", "left")
    gap = F.coalesce(F.col("distrust_share"), F.lit(0.0)) - F.coalesce(F.col("trust_share"), F.lit(0.0))
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(gap > threshold, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for the url of every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
