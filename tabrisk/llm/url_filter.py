"""Allow and block rules for web pages, extended to redirects, canonical links and mirrors.

The longest rule that fits an address decides.  An address without a rule follows its aliases:
the addresses that redirects, canonical links and mirror hosts connect it with, directly or
through others.  One with an allow rule allows them all, else one with a block rule blocks them,
and an address without any decided alias is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.components import connected_components, written
from tabrisk.sources.tables import read_table

#: Verdict, host and start of the path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: First labels of hosts that serve the site of the rest of the name.
MIRRORS = "www|m"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def declared_links(pages: DataFrame) -> DataFrame:
    """Addresses ``(host, path)`` of pages and of their canonical and refresh links ``(to_host, to_path)``."""
    tag = lambda name, attribute, value: F.regexp_extract("html", rf"(?is)<{name}\b(?=[^>]*\b{attribute}\s*=\s*[\"']?{value}\b)[^>]*>", 0)
    canonical = F.regexp_extract(tag("link", "rel", "canonical"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag("meta", "http-equiv", "refresh"), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select("host", "path", F.explode(F.array(canonical, refresh)).alias("to")).filter("to != ''")
    address = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).when(F.col("to").contains("://"), F.col("to"))
    folder = F.when(F.col("to").startswith("/"), F.lit("")).otherwise(F.regexp_replace(F.col("path"), "[^/]*$", ""))
    to = F.coalesce(address, F.concat(F.lit("http://"), "host", folder, "to"))
    return links.select("host", "path", host_of(to).alias("to_host"), path_of(to).alias("to_path"))


def matched_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of the rules ``(verdict, host, path)`` that fits each distinct address, if one does."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    wanted = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict")
    found = addresses.select("host", "path", F.explode(suffixes).alias("suffix")).join(wanted, "suffix").filter(F.col("path").startswith(F.col("start")))
    rule = F.concat("suffix", "start")
    longest = F.max(F.struct(F.length(rule).alias("length"), F.length("suffix").alias("host_length"), rule.alias("rule"), "verdict")).alias("best")
    return found.groupBy("host", "path").agg(longest).select("host", "path", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to pages with ``url`` and ``html``.

    A null url, or one without ``://``, has an empty host and path, and no rule or alias.  Repeated
    rows are judged alike.  Other columns are kept, but for those named like the new ones.  Of two
    rules for one host and path, allow loses to block.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    main = F.regexp_replace("host", rf"^({MIRRORS})\.(?=[^.]+\.)", "")
    links = declared_links(pages).unionByName(pages.select("host", "path", main.alias("to_host"), F.col("path").alias("to_path")))
    links = written(links.filter("host != '' and to_host != ''").distinct(), "url-links")

    ends = links.select("host", "path").union(links.select("to_host", "to_path")).distinct()
    ruled = written(ends.join(matched_rules(ends, rules), ["host", "path"], "left"), "url-rules")
    address = lambda host, path: F.concat_ws("", host, path)
    components = connected_components(links.select(address("host", "path").alias("a"), address("to_host", "to_path").alias("b")))
    named = ruled.withColumn("node", address("host", "path")).join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    decided = named.groupBy("component").agg(F.min("verdict").alias("alias_verdict"))  # allow comes before block
    verdicts = named.join(decided, "component").select("host", "path", "rule", F.coalesce("verdict", "alias_verdict").alias("verdict"))
    return pages.join(verdicts, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_pages(read_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
