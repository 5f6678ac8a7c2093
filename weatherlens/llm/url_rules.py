"""Allow and block rules for hosts and paths, matched to urls by sorted sweeps.

Written backwards, a host's labels turn "this host and all its subdomains" into
an interval of keys: `com.example.` begins every host under example.com. The
intervals of all rules are nested or apart. Sorted with the hosts, every
interval opens in front of the hosts it covers, so the last one opened before a
host, together with those around it, is the stack of rules that can apply.

A first sweep finds the hosts with rules around each url's host. A second one
does the same for paths: `com.example.//en/` begins every path under /en/ there.
A stack holds only rules nested in one another, however many a host has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlens.llm.ranges import range_bucket

# Verdict of a url that no rule fits.
DEFAULT_VERDICT = "allow"
# Sampled urls from which the sweeps' ranges are cut, and the characters of a key that a cut keeps.
RANGE_SAMPLE, CUT_CHARS = 20_000, 200

# Site rules: verdict, host, path.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
RULE_SCHEMA = "verdict string, host string, path string"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels from last to first, each closed by a dot: www.example.com gives com.example.www."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _host_prefixes(key: Column) -> Column:
    """The host of a key and all domains around it, as keys."""
    labels = F.split(key, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))


def _path_prefixes(key: Column) -> Column:
    """Every beginning of the path in a key of host, slash and path."""
    return F.transform(F.sequence(F.locate("/", key), F.length(key)), lambda n: F.substring(key, F.lit(1), n))


def _cuts(sample: DataFrame) -> list[str]:
    """Keys that cut the sampled ones into as many ranges as a shuffle has partitions."""
    parts = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sorted(row["key"] for row in sample.select(F.substring("key", 1, CUT_CHARS).alias("key")).collect())
    return sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []


def _open_rules(keys: DataFrame, rules: DataFrame, prefixes: Callable[[Column], Column], cuts: list[str]) -> DataFrame:
    """Each key with `open`, the rules whose own key begins it, longest first.

    `keys` and `rules` hold each key once; `prefixes` lists the beginnings of a key that may be rules.
    The sweep runs in ranges of keys. Each begins with a mark of its own, which carries over the rules still open there.
    """
    starts = keys.sparkSession.createDataFrame([("",), *((cut,) for cut in cuts)], "key string")
    around = rules.select("key").union(starts).distinct().withColumn("outer", F.explode(prefixes(F.col("key"))))
    entry = F.when(F.col("rule").isNotNull(), F.struct(F.length("outer").alias("depth"), F.col("outer").alias("key"), "rule"))
    marks = around.join(rules.withColumnRenamed("key", "outer"), "outer", "left").groupBy("key").agg(F.sort_array(F.collect_list(entry), asc=False).alias("stack"))

    events = marks.withColumn("asked", F.lit(False)).unionByName(keys.select("key", F.lit(None).cast(marks.schema["stack"].dataType).alias("stack"), F.lit(True).alias("asked")))
    sweep = Window.partitionBy("range").orderBy("key", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("range", range_bucket(F.col("key"), cuts)).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("asked")
    return swept.select("key", F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["key"])).alias("open"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """page_id, host, path, rule and verdict for every row.

    `rules` has verdict, host and path; a rule fits its host and all
    subdomains where the url's path begins with the rule's, and the longest
    host, then the longest path, wins. Rules with a null are ignored. A null
    url, or one without `://`, has an empty host and path. Without a fitting
    rule, `rule` is null and the verdict is `default`.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    known = rules.dropna(subset=["verdict", "host", "path"]).withColumn("site", host_key(F.translate("host", _UPPER, _LOWER)))
    sites = known.select(F.col("site").alias("key"), F.length("site").alias("rule")).distinct()
    # Of equal rules one that blocks counts, so that a repeated rule can't open a site.
    site_paths = known.groupBy(F.concat("site", F.lit("/"), "path").alias("key")).agg(F.max(F.struct("verdict", F.concat("host", "path").alias("rule"))).alias("rule"))

    def under_sites(places: DataFrame, cuts: list[str]) -> DataFrame:
        """Each host and path once for every host with rules that covers it; `key` joins the two."""
        hosts = places.select(host_key(F.col("host")).alias("key")).distinct()
        covered = _open_rules(hosts, sites, _host_prefixes, cuts).select(F.col("key").alias("host_key"), F.explode("open.key").alias("site"))
        return places.withColumn("host_key", host_key(F.col("host"))).join(covered, "host_key").select("host", "path", "site", F.concat("site", F.lit("/"), "path").alias("key"))

    places = urls.select("host", "path").distinct()
    picked = places.orderBy(F.xxhash64("host", "path")).limit(RANGE_SAMPLE).select(F.substring("host", -CUT_CHARS, CUT_CHARS).alias("host"), F.substring("path", 1, CUT_CHARS).alias("path"))
    sample = pages.sparkSession.createDataFrame(picked.collect(), picked.schema)
    host_cuts = _cuts(sample.select(host_key(F.col("host")).alias("key")))
    candidates = under_sites(places, host_cuts)
    fitting = _open_rules(candidates.select("key").distinct(), site_paths, _path_prefixes, _cuts(under_sites(sample, host_cuts)))

    decided = candidates.join(fitting.select("key", F.get("open", F.lit(0))["rule"].alias("rule")).where("rule is not null"), "key")
    best = decided.groupBy("host", "path").agg(F.max(F.struct(F.length("site").alias("depth"), "rule"))["rule"].alias("best"))
    return urls.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's verdict under the site rules."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.createDataFrame(RULES, RULE_SCHEMA))
