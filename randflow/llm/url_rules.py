"""URL filter: a list of rules, and association rules mined for the other URLs.

URLs that a listed rule decides are the labelled examples. FP-growth finds the
combinations of URL parts that go with a verdict; the rules that keep enough
support and confidence judge the URLs no listed rule fits. Everything runs as
DataFrame expressions and Spark's own FP-growth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from randflow.session import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    host: str      # fits this host and all its subdomains
    path: str      # the URL's path starts with it
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A to Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, HOST_AND_PATH, 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def listed_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_terms(url: Column, host: Column, path: Column) -> Column:
    """Every part of the URL as a term: host labels, path steps, query parameters with and without values, and more."""
    def named(kind: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.when(value != "", F.concat(F.lit(f"{kind}="), value)))

    parameters = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    single = {
        "scheme": F.regexp_extract(url, r"(?s)^(.*?)://", 1), "tld": F.substring_index(host, ".", -1),
        "domain": F.substring_index(host, ".", -2), "host": host,
        "ending": F.regexp_extract(F.substring_index(path, "/", -1), r"\.([^.]+)$", 1),
        "fragment": F.regexp_extract(url, r"(?s)(#)", 1)}
    terms = F.concat(
        F.array(*[F.when(value != "", F.concat(F.lit(f"{kind}="), value)) for kind, value in single.items()]),
        named("label", F.split(host, r"\.")), named("step", F.split(path, "/")),
        named("parameter", F.transform(parameters, lambda p: F.substring_index(p, "=", 1))), named("query", parameters))
    return F.coalesce(F.array_distinct(F.array_compact(terms)), F.array().cast("array<string>"))


def frequent_terms(examples: DataFrame, support: float) -> DataFrame:
    """Terms (``term``) in at least that share of the examples, and what each stands for (``shared``).

    Terms that occur in exactly the same examples make the same rules, so the
    first of them stands for all. This keeps URLs built from one pattern from
    multiplying the combinations. There are at most 1 / ``support`` frequent
    terms for each term that an example has on average.
    """
    least = examples.agg(F.ceil(F.count("*") * F.lit(support)).alias("least"))
    # The sum of the examples' hashes, next to their count, tells which terms go together.
    own = F.xxhash64("terms", "verdict").cast("decimal(20,0)")
    counts = examples.select(F.explode("terms").alias("term"), own.alias("own")).groupBy("term").agg(
        F.count("*").alias("uses"), F.sum("own").alias("rows")).join(F.broadcast(least), F.col("uses") >= F.col("least"))
    return counts.groupBy("uses", "rows").agg(F.collect_list("term").alias("alike")).select(
        F.explode("alike").alias("term"), F.array_min("alike").alias("shared"))


def mine_rules(examples: DataFrame, frequent: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules (terms, verdict, confidence, support) from ``terms`` and ``verdict`` of examples."""
    label = F.concat(F.lit("verdict="), F.col("verdict"))
    shared = frequent.agg(F.collect_set("shared").alias("shared"))
    baskets = examples.join(F.broadcast(shared), F.lit(True)).select(
        F.array_append(F.array_intersect("terms", "shared"), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent")[0].startswith("verdict=")).where(
        ~F.exists("antecedent", lambda t: t.startswith("verdict="))).select(
        F.array_sort("antecedent").alias("terms"), F.substring(F.col("consequent")[0], len("verdict=") + 1, 99).alias("verdict"),
        "confidence", "support")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               support: float = 0.01, confidence: float = 0.8, otherwise: str = ALLOW) -> DataFrame:
    """Allow or block every URL.

    Returns the id, ``host``, ``path``, ``rule`` (the longest listed rule that
    fits, or null), ``verdict`` and ``mined`` (the terms of the mined rule that
    decided, or null). Of the mined rules whose terms a URL has, the surest
    decides; a URL that none fits gets ``otherwise``. A null URL or one without
    ``://`` has an empty host and path. Repeated rows and null ids keep their
    rows; an empty table gives an empty result.

    Every part of a URL counts (see :func:`url_terms`); parts rarer than
    ``support`` among the listed URLs take no part in mining, as they could not
    make a rule. Mined rules are found by an inverted index: each is filed under
    its rarest term, and URLs with the same terms are looked up once.
    """
    shared_dir(pages.sparkSession)
    url = F.col(url_col)
    parsed = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parsed.select(
        id_col, "host", "path", listed_rule(rules, F.col("host"), F.col("path")).alias("listed"),
        url_terms(F.col("url"), F.col("host"), F.col("path")).alias("terms"))

    examples = judged.where("listed is not null").select("terms", "listed.verdict")
    frequent = frequent_terms(examples, support).checkpoint()
    mined = mine_rules(examples, frequent, support, confidence).withColumn("rule_no", F.xxhash64("terms", "verdict")).checkpoint()
    term = mined.select("rule_no", F.explode("terms").alias("shared"))
    spread = term.groupBy("shared").agg(F.count("*").alias("uses"))
    index = term.join(spread, "shared").groupBy("rule_no").agg(
        F.min(F.struct("uses", "shared"))["shared"].alias("filed")).join(mined, "rule_no").select(
        "filed", "terms", F.struct("confidence", "support", "verdict", "terms").alias("found")).checkpoint()

    # Only terms that some rule uses tell URLs apart. A URL that a listed rule decides gets a key of its
    # own, which no mined rule has, so that the join spreads such URLs.
    used = frequent.join(spread, "shared").select("term", "shared").checkpoint()
    vocabulary = used.agg(F.collect_list("term").alias("vocabulary"))
    known = F.array_sort(F.array_intersect("terms", F.coalesce("vocabulary", F.array().cast("array<string>"))))
    keyed = judged.join(F.broadcast(vocabulary), F.lit(True), "left").select(
        id_col, "host", "path", "listed", F.when(F.col("listed").isNull(), known).otherwise(
            F.array(F.xxhash64("host", "path", id_col).cast("string"))).alias("known"))
    kinds = keyed.where("listed is null").select("known").distinct()
    held = kinds.select("known", F.explode("known").alias("term")).join(F.broadcast(used), "term").groupBy("known").agg(
        F.collect_set("shared").alias("held"))
    best = (held.select("known", "held", F.explode("held").alias("filed")).join(index, "filed")
            .where(F.size(F.array_except("terms", "held")) == 0).groupBy("known").agg(F.max("found").alias("found")))
    return keyed.join(best, "known", "left").select(
        id_col, "host", "path", "listed.rule",
        F.coalesce("listed.verdict", "found.verdict", F.lit(otherwise)).alias("verdict"), F.col("found.terms").alias("mined"))
