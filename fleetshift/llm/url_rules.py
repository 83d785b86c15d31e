"""URL filters: written rules first, then association rules mined from the URLs that those rules decide.

A URL's tokens are the letter and digit runs of its host, path and query. FP-growth finds combinations of tokens
that are frequent among labelled URLs; those that nearly always come with one label become rules. A rule is
listed in an inverted index under its rarest token, so a URL meets only the rules that share that token with it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetshift.llm.words import number_rows, sample_by_label
from fleetshift.operators.joins import join_small

ALLOW, BLOCK = "allow", "block"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def url_host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?`, `#` or the end, with A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The different runs of ASCII letters and digits of a URL, marked by the part they are in; any number is `0`."""
    query = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^?#]*\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(_runs("host", url_host(url)), _runs("path", url_path(url)), _runs("query", query)))


def _runs(part: str, value: Column) -> Column:
    words = F.filter(F.split(F.translate(value, CAPITALS, SMALL), "[^a-z0-9]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.concat(F.lit(f"{part}:"), F.when(w.rlike("^[0-9]+$"), F.lit("0")).otherwise(w)))


def written_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """`text` or `verdict` of the longest rule that fits, the earlier one of equals; null where none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        out = F.when(fits, F.lit(getattr(rule, value))).otherwise(out)
    return out


def mine_rules(
    labelled: DataFrame, tokens: str, label: str, support: float = 0.002, confidence: float = 0.7, width: int = 12, each: int = 200_000
) -> DataFrame:
    """Rules from token combinations to a label: `needs`, `verdict`, `confidence`, `support` and `token`, their rarest one.

    Different token sets of each label count once, about `each` of every label (all, where there are fewer).
    Of each set the `width` tokens whose labels are least mixed are combined. A rule holds in `confidence` of its
    cases and in the share `support` of all; one that adds tokens to another without being surer is dropped.
    """
    known = labelled.where(F.col(label).isNotNull()).select(F.col(tokens).alias("tokens"), F.col(label).alias("label")).distinct()
    some = sample_by_label(known, "label", "tokens", each).select(F.monotonically_increasing_id().alias("number"), "*").checkpoint()
    total = some.count()
    single = some.select("label", F.explode("tokens").alias("token")).groupBy("token", "label").agg(F.count("*").alias("n"))
    every = single.groupBy("token").agg(F.sum("n").alias("n"), F.max("n").alias("most")).where(F.col("n") >= support * total).checkpoint()
    found = join_small(some.select("number", "label", F.explode("tokens").alias("token")), every, "token")
    order = Window.partitionBy("number").orderBy(F.desc(F.col("most") / F.col("n")), F.desc("n"), "token")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= width)
    items = best.groupBy("number").agg(F.concat(F.collect_list("token"), F.array(F.concat(F.lit("label:"), F.first("label")))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    verdict = F.col("consequent")[0]
    free = ~F.exists("antecedent", lambda t: t.startswith("label:"))
    mined = model.associationRules.where(verdict.startswith("label:") & free).select(
        F.array_sort("antecedent").alias("needs"), F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support"
    )
    rarest = F.min(F.struct("n", "token"))["token"].alias("token")
    index = mined.select("needs", F.explode("needs").alias("token")).join(every, "token").groupBy("needs").agg(rarest)
    rules = mined.join(index, "needs").checkpoint()
    wider = rules.select(F.col("needs").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("surer"), F.col("token").alias("shared"))
    longer = rules.select("needs", "verdict", "confidence", F.explode("needs").alias("shared")).join(wider, "shared")
    inside = (F.size("part") < F.size("needs")) & (F.size(F.array_except("part", "needs")) == 0)
    idle = longer.where(inside & (F.col("same") == F.col("verdict")) & (F.col("surer") >= F.col("confidence"))).select("needs", "verdict")
    return rules.join(idle, ["needs", "verdict"], "left_anti").checkpoint()


def judge_urls(pages: DataFrame, url: str = "url", key: str = "page_id", rules: list[Rule] = RULES, **mining: float) -> DataFrame:
    """`key`, `host`, `path`, `rule` (the written rule that decides, else null) and `verdict` of every row.

    Where no written rule fits, the surest mined rule decides, then the longer and the more frequent one. URLs
    that meet none, null ones included, get the verdict that most labelled URLs have, `allow` if there are none.
    Rows may repeat and their keys be null. `mining` goes to `mine_rules`.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parts = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    written = {name: written_rule(F.col("host"), F.col("path"), rules, value) for name, value in (("rule", "text"), ("given", "verdict"))}
    rows, number = number_rows(parts.withColumns(written).withColumn("tokens", url_tokens(F.col("url"))).drop("url"))
    mined = mine_rules(rows, "tokens", "given", **mining)
    common = rows.where("given is not null").groupBy("given").count().orderBy(F.desc("count"), "given").first()
    asked = rows.where("given is null").select(number, "tokens", F.explode("tokens").alias("token"))
    met = join_small(asked, mined, "token").where(F.size(F.array_except("needs", "tokens")) == 0)
    surest = F.max(F.struct("confidence", F.size("needs"), "support", "verdict"))["verdict"]
    found = met.groupBy(number).agg(surest.alias("found"))
    verdict = F.coalesce("given", "found", F.lit(common["given"] if common else ALLOW))
    return rows.join(found, number, "left").select(F.col("id").alias(key), "host", "path", "rule", verdict.alias("verdict"))
