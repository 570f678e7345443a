"""Judge URLs by a list of rules and, where none fits, by mined combinations of URL parts.

The URLs that the list decides are labelled examples. FP-growth finds the combinations of host
and path parts that are frequent among them; those that nearly always mean "block" become rules
of their own. An inverted index from parts to mined rules finds the rules that fit a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import materialize

# rule (host suffix and path prefix) -> verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Share of labelled URLs that has a mined combination, share of those that are blocked, and
# most parts in a combination.
SUPPORT = 0.01
CONFIDENCE = 0.95
PARTS = 3

# URLs that a combination needs, however few are labelled.
LEAST_URLS = 10


def host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for null and for URLs without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """The path up to a query or fragment; empty for null and for URLs without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host and path prefix fit, or null."""
    fits = lambda rule: (F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])
                         & path.startswith("/" + rule.partition("/")[2]))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def url_parts(host: Column, path: Column) -> Column:
    """The distinct labels of the host and words of the path, marked by where they stand."""
    marked = lambda text, between, mark: F.transform(
        F.array_remove(F.split(text, between), ""), lambda part: F.concat(F.lit(mark), part))
    return F.array_distinct(F.concat(marked(host, r"[.-]", "host:"), marked(F.lower(path), r"[^a-z]+", "path:")))


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Combinations of parts that mean "block": ``combination``, ``confidence``.

    ``labelled`` has ``parts`` and ``verdict``. The number of combinations is bounded by the
    support, not by the number of URLs. A combination that fewer than ``LEAST_URLS`` URLs have is no rule.
    """
    marked = labelled.select(F.when(F.col("verdict") == "block", F.concat("parts", F.array(F.lit("verdict:block"))))
                             .otherwise(F.col("parts")).alias("items")).filter(F.size("items") > 0)
    share = max(support, LEAST_URLS / max(1, marked.count()))
    sets = FPGrowth(minSupport=min(1.0, share), minConfidence=confidence).fit(marked).freqItemsets
    sets = materialize(sets.filter((F.size("items") <= PARTS + 1) & (F.col("freq") >= LEAST_URLS)))
    blocked = F.array_contains("items", "verdict:block")
    key = lambda items: F.sort_array(items)
    both = sets.filter(blocked).select(key(F.array_remove("items", "verdict:block")).alias("combination"),
                                       F.col("freq").alias("blocked"))
    every = sets.filter(~blocked).select(key(F.col("items")).alias("combination"), "freq")
    share = F.col("blocked") / F.col("freq")
    return both.join(every, "combination").select("combination", share.alias("confidence")).filter(share >= confidence)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` (combination, if one decided).

    The longest fitting rule decides. Without one, a URL is blocked if it has all parts of a mined
    combination, else allowed. Repeated rows are judged alike; null URLs have no parts and are allowed.
    """
    urls = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    urls = urls.withColumn("parts", url_parts(F.col("host"), F.col("path")))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()])
    mined = mine_rules(urls.filter("rule IS NOT NULL").select("parts", verdict.alias("verdict")))
    # Each combination is filed under its first part; a URL looks up the entries of its own parts.
    # Their number is bounded by the support, so the index is part of the plan.
    index: dict[str, list[list[str]]] = {}
    for row in mined.sort("combination").collect():
        index.setdefault(row["combination"][0], []).append(row["combination"])
    fitting = F.lit(None).cast("array<string>")
    if index:
        strings = lambda values: F.array(*map(F.lit, values))
        entries = F.create_map(*[x for part, found in index.items()
                                 for x in (F.lit(part), F.array(*map(strings, found)))])
        known = F.filter(F.transform("parts", lambda p: F.try_element_at(entries, p)), lambda c: c.isNotNull())
        fitting = F.get(F.filter(F.flatten(known), lambda c: F.size(F.array_except(c, "parts")) == 0), F.lit(0))
    judged = urls.withColumn("mined", F.when(F.col("rule").isNull(), fitting))
    return judged.select(key, "host", "path", "rule", F.coalesce(verdict, F.when(
        F.col("mined").isNotNull(), "block").otherwise("allow")).alias("verdict"), "mined")


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
