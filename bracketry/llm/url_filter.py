"""URL filter: explicit rules first, boosted trees on lexical features for the rest.

Everything runs as DataFrame expressions and MLlib trees. The trees learn from the URLs that the
rules decide.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict). A rule fits its host and all subdomains where the URL's path starts
#: with its own; of those that fit, the longest decides.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
TREES = 12
DEPTH = 4
#: Labelled URLs that the trees are fitted on at most, taken evenly by a hash of the URL.
TRAINING_URLS = 200_000
#: A suffix's share of allowed URLs counts as if so many more had the share of all.
PRIOR_URLS = 20

FEATURES = ["length", "host_length", "host_depth", "path_depth", "digit_share", "entropy",
            "parameters", "hyphens", "suffix_count", "suffix_allowed"]


def url_host(url: Column) -> Column:
    """Lower-cased A-Z; empty for a null or a URL without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(host: Column, path: Column, rules) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(
            path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))

    def share(letter: Column) -> Column:
        return (size - F.length(F.replace(url, letter, F.lit("")))) / size

    entropy = F.aggregate(F.filter(letters, lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return {"length": size, "host_length": F.length(host),
            "host_depth": F.size(F.split(host, r"\.")), "path_depth": F.size(F.split(path, "/")),
            "digit_share": F.length(F.regexp_replace(url, r"[^0-9]", "")) / size,
            "entropy": entropy, "parameters": F.size(F.split(url, "[?&]")) - 1,
            "hyphens": F.length(F.regexp_replace(url, r"[^-_]", ""))}


def filter_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url",
                trees: int = TREES) -> DataFrame:
    """Judge every URL, as (page_id, host, path, rule, verdict, score).

    The verdict is the longest fitting rule's; without one it is that of the trees, whose score is
    their probability of ``allow``. If the rules decide no URL, or all alike, there is nothing to
    learn: the other URLs get that one verdict, or ``allow`` if there is none."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
    rows = rows.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    rows = rows.withColumn("found", _rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("label", (F.col("found.verdict") == "allow").cast("double"))
    rows = rows.withColumn("suffix", F.substring_index("host", ".", -1))
    labelled = rows.where("label is not null")
    total, allowed = labelled.agg(F.count("*"), F.sum("label")).first()
    result = ["page_id", "host", "path", F.col("found.rule").alias("rule")]
    if not total or allowed in (0, total):
        other = "block" if total and not allowed else "allow"
        return rows.select(*result, F.coalesce("found.verdict", F.lit(other)).alias("verdict"),
                           F.lit(float(other == "allow")).alias("score"))

    suffixes = rows.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_count"),
        ((F.coalesce(F.sum("label"), F.lit(0.0)) + PRIOR_URLS * allowed / total)
         / (F.count("label") + PRIOR_URLS)).alias("suffix_allowed"))
    named = _lexical(url, F.col("host"), F.col("path"))
    featured = rows.join(suffixes, "suffix").withColumns(
        {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in named.items()})
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(featured)
    training = vectors.where("label is not null")
    if total > TRAINING_URLS:
        slots = 1 << 20
        training = training.where(F.pmod(F.xxhash64("url"), F.lit(slots))
                                  < int(slots * TRAINING_URLS / total))
    model = GBTClassifier(maxIter=trees, maxDepth=DEPTH, stepSize=0.3, seed=7, maxBins=64,
                          cacheNodeIds=False).fit(training.select("features", "label"))
    judged = model.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    learned = F.when(F.col("score") >= 0.5, "allow").otherwise("block")
    return judged.select(*result, F.coalesce("found.verdict", learned).alias("verdict"), "score")


def url_filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all URLs of the pages table."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
