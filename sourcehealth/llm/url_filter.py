"""URL filtering by a rule list, and by token combinations mined from the pages that the list judges."""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourcehealth.llm.common import pinned

ALLOW, BLOCK = "allow", "block"
_LABEL = "verdict="


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain of it, and a path that begins like the rule's."""
    fitting = [F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule))
               for rule in sorted(rules, key=len, reverse=True) for name, _, rest in [rule.partition("/")]]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of its host, segments of its path, and names of its query fields."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    parts = [("host:", F.split(host, r"\.")), ("path:", F.split(path, "/")),
             ("field:", F.transform(F.split(query, "&"), lambda pair: F.substring_index(pair, "=", 1)))]

    def marked(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda value: value != ""), lambda value: F.concat(F.lit(kind), value))

    return F.array_distinct(F.concat(*[marked(kind, values) for kind, values in parts]))


def frequent_items(labelled: DataFrame, min_rows: int) -> DataFrame:
    """``token, item, n`` for each token that at least ``min_rows`` of the rows (``tokens``) hold.

    Tokens that always occur together are one item, named by the first of them.
    Else a path that a few pages share would give a rule for each subset of its
    segments, all with the same evidence.  Two tokens occur together if they are
    held by equally many rows with equal digests.  There are at most as many
    frequent tokens as an average row holds, divided by the share of rows asked for.
    """
    held = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(38,0)").alias("row"))
    counts = held.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= min_rows)
    return counts.select("token", F.min("token").over(Window.partitionBy("n", "rows")).alias("item"), "n")


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """``antecedent, verdict, confidence, support`` from ``tokens, verdict``: sets of ``items`` that nearly always meet one verdict."""
    numbered = labelled.withColumn("row", F.monotonically_increasing_id())
    held = numbered.select("row", "verdict", F.explode_outer("tokens").alias("token")).join(F.broadcast(items), "token", "left").groupBy("row", "verdict").agg(
        F.collect_set("item").alias("items"))
    baskets = held.select(F.concat("items", F.array(F.concat(F.lit(_LABEL), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return found.where(F.col("consequent")[0].startswith(_LABEL) & ~F.exists("antecedent", lambda t: t.startswith(_LABEL))).select(
        "antecedent", F.expr(f"substring(consequent[0], {len(_LABEL) + 1})").alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.01, min_confidence: float = 0.9,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: ``page_id, host, path, rule, verdict`` and ``confidence`` of a mined rule.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. The pages that it
    judges are the labels from which FP-growth mines rules for all others. Of the
    mined rules whose items a URL holds, the most confident decides, then the
    best supported, then ``block`` before ``allow``; without any, the page is
    allowed. Of tokens that always occur together on the labelled pages, any one
    will do. Each rule stands in an inverted index under the rarest of its items,
    and each distinct URL is looked up once.

    A null url, and one without ``://``, has no host, path or rule and is
    allowed. Repeated rows are judged alike.
    """
    url = F.col("url")
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url")).withColumns(
        {"host": host_of(url), "path": path_of(url)}).withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None).cast("string")
    tokens = url_tokens(url, F.col("host"), F.col("path"))
    labelled = rows.where("rule is not null").select(tokens.alias("tokens"), listed.alias("verdict"))
    items = pinned(frequent_items(labelled, max(1, math.ceil(min_support * labelled.count()))))
    mined = mine_rules(labelled, items, min_support, min_confidence).withColumn("number", F.monotonically_increasing_id())
    seldom = items.select("item", "n").distinct()
    index = mined.select("*", F.explode("antecedent").alias("item")).join(F.broadcast(seldom), "item").groupBy("number").agg(
        F.min_by("item", F.struct("n", "item")).alias("item"), *[F.first(name).alias(name) for name in ("antecedent", "verdict", "confidence", "support")])
    open_urls = rows.where("rule is null and host <> ''").select("url", "host", "path").distinct().select("url", F.explode(tokens).alias("token"))
    held = open_urls.join(F.broadcast(items), "token").groupBy("url").agg(F.collect_set("item").alias("items"))
    hits = held.select("url", "items", F.explode("items").alias("item")).join(index, "item").where(F.size(F.array_except("antecedent", "items")) == 0)
    best = hits.groupBy("url").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best"))
    return rows.join(best, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(listed, F.when(F.col("rule").isNull(), F.col("best.verdict")), F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("best.confidence")).alias("confidence"))
