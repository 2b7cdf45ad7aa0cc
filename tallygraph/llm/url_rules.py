"""Judge URLs by a list of host and path rules, as one sorted sweep.

A host written backwards (``net.example.www``) and followed by its path is a key in which
everything below a rule forms one interval: the keys that start with the rule's own key.
Such intervals are nested or apart, never crossed.  URLs and the ends of all intervals are
sorted together, and the running number of open intervals is the height of the stack of
active rules at each place: the rule on top, which is the longest one that fits, is the
last one opened at that height.

A rule also fits the subdomains of its host, whose paths follow further labels, so a URL
takes part once for each number of labels that the rules' hosts have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.sources.tables import read_table

#: Rules of the page filter: host, path, verdict.
PAGE_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""
#: Words of host names that speak against a page when no rule fits.
UNWANTED_HOST = r"(?i)(^|[.-])(ads?|adult|casino|porn|spam|track|tracker)([.-]|$)"

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(nullif(instr(url, '://'), 0), NULL) AS scheme, url FROM pages
), split AS (
  SELECT page_id, coalesce(regexp_extract(substr(url, scheme + 3), '^[^/?#]*'), '') AS raw,
    coalesce(regexp_extract(substr(url, scheme + 3), '^[^/?#]*([^?#]*)', 1), '') AS path
  FROM parts
), cut AS (
  SELECT page_id, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, path FROM split
), rules(rule_host, rule_path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), fits AS (
  SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
  FROM cut LEFT JOIN rules ON ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path)
), best AS (
  SELECT page_id, host, path, max_by(rule, length(rule)) AS rule, max_by(verdict, length(rule)) AS verdict
  FROM fits GROUP BY ALL
)
SELECT page_id, host, path, rule, coalesce(verdict, CASE WHEN
  regexp_matches(host, '(^|[.-])(ads?|adult|casino|porn|spam|track|tracker)([.-]|$)') THEN 'block' ELSE 'allow' END) AS verdict
FROM best
"""


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty for null and without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _key(labels: Column, path: Column) -> Column:
    # no host holds a slash, so the first one ends the host; binary values sort by byte
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, unwanted_host: str = UNWANTED_HOST, blocks: int | None = None) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``); a rule fits its host and all
    subdomains when the path starts with the rule's.  The longest rule wins, of equally long
    ones that with the longer host.  ``rule`` is host and path of the winner; without one it is
    null, and the page is blocked if its host matches ``unwanted_host``.

    URLs are dealt over ``blocks`` (default: four for each shuffle partition) by their hash,
    so that a host with a third of all pages has no task of its own; every block sweeps past all rules.

    Null URLs and such without ``://`` have empty hosts and paths, which no rule fits.  Repeated
    rows stay repeated.  Of rules with equal host and path, ``block`` wins; rules with nulls are
    left out.  Other columns of either table don't matter.
    """
    blocks = blocks or 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rules = rules.where("host is not null and path is not null and verdict is not null")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    host, path = split_url(F.col("url"))
    rows = pages.groupBy("page_id", "url").agg(F.count("*").alias("copies")).select("page_id", "copies", host.alias("host"), path.alias("path"))

    sizes = F.coalesce(rules.agg(F.array_sort(F.collect_set(F.size(_labels(F.col("host")))))).scalar(), F.array().cast("array<int>"))
    labels = _labels(F.col("host"))
    fitting = F.filter("sizes", lambda n: n <= F.size(labels))
    # a URL without a fitting number of labels still takes part once, with a key below all rules
    depths = F.when(F.size(fitting) > 0, fitting).otherwise(F.array(F.lit(0)))
    urls = rows.withColumn("sizes", sizes).withColumn("depth", F.explode(depths)).select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(blocks)).alias("block"),
        F.when(F.col("depth") > 0, _key(F.slice(labels, 1, F.col("depth")), F.col("path"))).otherwise(F.lit(b"")).alias("key"),
        F.lit(1).alias("order"),
        F.lit(0).alias("step"),
        F.struct("page_id", "copies", "host", "path").alias("page"),
        F.lit(None).cast("struct<length:int,host_length:int,rule:string,verdict:string>").alias("opened"),
    )
    start = _key(_labels(F.col("host")), F.col("path"))
    text = F.concat("host", "path")
    rule = F.struct(F.length(text).alias("length"), F.length("host").alias("host_length"), text.alias("rule"), "verdict")
    ends = F.array(
        F.struct(start.alias("key"), F.lit(0).alias("order"), F.lit(1).alias("step"), rule.alias("opened")),
        # no UTF-8 text has the byte FF: it comes after all keys below the rule
        F.struct(F.concat(start, F.lit(b"\xff")).alias("key"), F.lit(2).alias("order"), F.lit(-1).alias("step"), F.lit(None).cast("struct<length:int,host_length:int,rule:string,verdict:string>").alias("opened")),
    )
    bounds = rules.select(F.explode(ends).alias("end")).select("end.*").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    bounds = bounds.withColumn("block", F.col("block").cast("long")).withColumn("page", F.lit(None).cast(urls.schema["page"].dataType))

    sweep = Window.partitionBy("block").orderBy("key", "order").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("block", "height").orderBy("key", "order").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        urls.unionByName(bounds)
        .withColumn("height", F.sum("step").over(sweep))
        .withColumn("top", F.when(F.col("height") > 0, F.last("opened", ignorenulls=True).over(level)))
        .where("page is not null")
    )
    best = swept.groupBy("block", "page").agg(F.max("top").alias("top"))
    default = F.when(F.col("page.host").rlike(unwanted_host), "block").otherwise("allow")
    return best.select(
        "page.page_id",
        "page.host",
        "page.path",
        "top.rule",
        F.coalesce("top.verdict", default).alias("verdict"),
        F.explode(F.sequence(F.lit(1), F.col("page.copies"))).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the page rules on the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), spark.sql(PAGE_RULES))
