"""Allowing and blocking web pages by their address.

Explicit rules come first: a rule names a host, with all its subdomains, and
the start of a path, and the longest fitting rule decides.  Pages that no rule
fits are judged by what the addresses of bad pages have in common.  Whether a
page is bad is read off its own text, never off the rules, which would only
repeat themselves.  Frequent-pattern mining over the parts of the addresses
yields combinations that imply a bad page with high confidence, and a page that
has all parts of one is blocked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanflow.llm.quality_classifier import score_documents
from urbanflow.llm.text import read_table
from urbanflow.operators.materialise import materialise

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# A pattern counts from this share of the addresses with a known text on, and from so many of them.
MIN_SUPPORT = 0.005
MIN_ADDRESSES = 10
MIN_CONFIDENCE = 0.9
BAD = "text=bad"
# What a reader does not see, and the parts around the text of a page.
UNREAD = r"(?is)<!--.*?-->|<(script|style|head|nav|header|footer|aside)\b.*?</\1\s*>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda group: F.coalesce(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``size, rule, verdict``; null if none does."""
    found = []
    for rule, verdict in rules.items():
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        found.append(F.when(fits, F.struct(
            F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def address_parts(url: Column, host: Column, path: Column) -> Column:
    """The parts that patterns are made of: host labels, the domain ending, folders, file ending and query names."""
    tagged = lambda tag, values: F.transform(F.array_remove(values, ""), lambda v: F.concat(F.lit(tag), v))
    labels = F.split(host, r"\.")
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        tagged("host=", F.flatten(F.array(labels, F.split(host, r"[.-]")))),
        tagged("domain=", F.array(F.element_at(labels, -1))),
        tagged("folder=", F.filter(F.split(path, "/"), lambda v: ~v.rlike("[0-9]"))),
        tagged("ending=", F.array(F.regexp_extract(path, r"\.([A-Za-z]+)$", 1))),
        tagged("query=", F.transform(F.split(query, "&"), lambda v: F.regexp_extract(v, "^([^=]*)", 1))),
    ))


def page_text(html: Column) -> Column:
    """The text of a page without menus and footers: a line for each paragraph, heading, row or list item."""
    lines = F.regexp_replace(F.regexp_replace(html, UNREAD, " "), r"(?i)</?(?:p|br|div|h[1-6]|li|tr)\b[^>]*>", "\n")
    text = F.regexp_replace(lines, "<[^>]*>", "")
    for name, character in {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&#x27;": "'", "&nbsp;": " ", "&amp;": "&"}.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.trim(F.regexp_replace(text, r"\n\s*\n", "\n"), F.lit(" \n"))


def parts_that_go_together(addresses: DataFrame) -> DataFrame:
    """``part`` and ``same``, the smallest part that occurs in exactly the same addresses.

    Equal sets of addresses have equal sizes and equal sums of hashes.
    """
    places = (
        addresses.select(F.xxhash64("parts").cast("decimal(20,0)").alias("address"), F.explode("parts").alias("part"))
        .groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.sum("address").alias("addresses"))
    )
    return places.join(places.groupBy("n", "addresses").agg(F.min("part").alias("same")), ["n", "addresses"]).select("part", "same")


def mine_patterns(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``parts``, ``confidence`` and ``support`` of the combinations that imply a bad page.

    ``judged`` has ``parts`` and ``bad``, one row per address.  Without rows there are no patterns.
    """
    label = F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>"))
    baskets = materialise(judged.select(F.concat("parts", label).alias("items")), "address-parts")
    n = baskets.count()
    if not n:
        return baskets.select(F.col("items").alias("parts"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    model = FPGrowth(
        itemsCol="items", minSupport=max(min_support, min(1.0, MIN_ADDRESSES / n)), minConfidence=min_confidence).fit(baskets)
    return model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.col("antecedent").alias("parts"), "confidence", "support")


def judge_pages(pages: DataFrame, texts: DataFrame, rules: Mapping[str, str] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``confidence`` to every page.

    ``texts`` has ``url`` and ``bad``, whether the text found there is bad; an address
    with several texts is bad when most of them are.
    ``rule`` is the longest fitting one, null if none fits.  Then the verdict is
    "block" when the address holds a mined pattern, with the confidence of the best
    one, else "allow".  An address that is null or has no host is allowed.
    Repeated rows are judged alike.  Existing columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    parsed = pages.drop("host", "path", "rule", "verdict", "confidence").withColumns({"host": host, "path": path}).withColumn(
        "_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    urls = materialise(
        parsed.where(F.col(url_col).isNotNull()).select(F.col(url_col).alias("_url"), "host", "path", "_rule").distinct()
        .select("_url", address_parts(F.col("_url"), F.col("host"), F.col("path")).alias("parts"), "_rule.verdict"), "addresses")
    known = texts.where(F.col("bad").isNotNull()).groupBy(F.col("url").alias("_url")).agg(
        (F.avg(F.col("bad").cast("int")) > 0.5).alias("bad"))
    # Parts that always occur together would multiply the patterns; one stands for all of them, also
    # in addresses that have only some.  Parts of addresses without a known text are in no pattern.
    same = materialise(parts_that_go_together(urls.join(known, "_url")), "address-part-names")
    renamed = urls.select("_url", F.explode("parts").alias("part")).join(same, "part").groupBy("_url").agg(F.collect_set("same").alias("parts"))
    urls = materialise(
        urls.drop("parts").join(renamed, "_url", "left").withColumn("parts", F.coalesce("parts", F.array().cast("array<string>"))),
        "renamed-addresses")
    patterns = materialise(mine_patterns(urls.join(known, "_url")), "address-patterns")

    # Each pattern is filed under its rarest part only, so that common parts find nothing.
    open_urls = urls.where(F.col("verdict").isNull()).select("_url", "parts", F.explode("parts").alias("part"))
    frequency = urls.select(F.explode("parts").alias("part")).groupBy("part").count()
    filed = (
        patterns.select("parts", "confidence", F.explode("parts").alias("part")).join(frequency, "part")
        .groupBy("parts", "confidence").agg(F.min_by("part", F.struct("count", "part")).alias("part"))
        .withColumnRenamed("parts", "pattern")
    )
    hits = (
        open_urls.join(filed, "part").where(F.size(F.array_except("pattern", "parts")) == 0)
        .groupBy("_url").agg(F.max("confidence").alias("confidence"))
    )
    return parsed.join(hits, F.col(url_col) == F.col("_url"), "left").select(
        *[c for c in parsed.columns if c != "_rule"], F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow")).alias("verdict"), "confidence")


def url_filters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page; what makes a text bad is learnt from the labelled documents."""
    pages = read_table(spark, folder, "pages")
    scores = score_documents(
        pages.where(F.col("url").isNotNull() & F.col("html").isNotNull()).select("url", page_text(F.col("html")).alias("text")),
        read_table(spark, folder, "labels"), id_col="url", examples=read_table(spark, folder, "documents"))
    texts = scores.select(F.col("doc_id").alias("url"), (F.col("score") < 0.5).alias("bad"))
    return judge_pages(pages.select("page_id", "url"), texts).drop("url")
