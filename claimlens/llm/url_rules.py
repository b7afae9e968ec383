"""Allow or block web addresses, by listed rules first and by mined rules for the rest.

Listed rules name a host and the beginning of a path.  Addresses they decide are
the labels from which frequent pattern growth mines combinations of address
tokens (domain levels, path folders) that go with a verdict.  Rules are kept by support and
confidence, and a longer one only if it is surer than every shorter one it
contains.  An address matches a rule when it has all its tokens, found through an
index from tokens to rules; the surest one decides.

Tokens that stand in exactly the same labelled addresses, such as the folders of a common
path, count as one, and a token that decides alone is in no longer rule, as none could be
surer.  So a deep common path doesn't multiply the rules; folders that nest in many steps of
different frequency without deciding still can.  An address without a matching rule is allowed.  NULL addresses and
those without ``://`` have an empty host and path and are allowed.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

VERDICTS = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to ``?`` or ``#``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    return (F.coalesce(F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        name, slash, rest = rule.partition("/")
        fits = (F.col("host") == name) | F.col("host").endswith("." + name)
        found = F.when(fits & F.col("path").startswith(slash + rest), F.lit(rule)).otherwise(found)
    return found


def url_tokens() -> Column:
    """Distinct tokens of the columns ``host`` and ``path``: each domain level counted from the
    right, and each folder of the path, with digits written as 0."""
    levels = F.transform(F.reverse(F.split("host", r"\.")), lambda x, at: F.concat(F.lit("host"), at.cast("string"), F.lit("="), x))
    folders = F.transform(F.filter(F.split("path", "/"), lambda x: x != ""),
                          lambda x: F.concat(F.lit("path="), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.concat(levels, folders))


Rule = tuple[list[str], str, float, int]


def frequent_tokens(labelled: DataFrame, least: float) -> list[Row]:
    """Tokens in ``least`` labelled addresses or more: ``token``, ``total``, the count of each verdict, and ``same``, the
    first of all tokens that stand in the same addresses.  An address has few tokens, so the least count bounds how many."""
    address = F.xxhash64("tokens").cast("decimal(38,0)")
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in VERDICTS]
    found = (labelled.select(F.explode("tokens").alias("token"), "verdict", address.alias("address")).groupBy("token")
             .agg(F.count("*").alias("total"), F.sum("address").alias("addresses"), *counts).where(F.col("total") >= least))
    return found.withColumn("same", F.min("token").over(Window.partitionBy("total", "addresses"))).collect()


def mine_rules(labelled: DataFrame, support: float, confidence: float) -> tuple[list[Rule], dict[str, str]]:
    """``(tokens, verdict, confidence, count)`` of the rules in ``labelled``, which has ``tokens`` and ``verdict``,
    surest first, and for each frequent token the one that stands for it in rules."""
    least = max(1.0, support * labelled.count())
    frequent = frequent_tokens(labelled, least)
    same = {row["token"]: row["same"] for row in frequent}
    certain = {row["same"]: (v, row["total"]) for row in frequent for v in VERDICTS if row[v] == row["total"]}
    kept: list[Rule] = [([token], verdict, 1.0, total) for token, (verdict, total) in sorted(certain.items())]
    open_tokens = {token: first for token, first in same.items() if first not in certain}
    if not open_tokens:
        return sorted(kept, key=lambda r: (-r[2], -r[3], r[0], r[1])), same
    marks = [f"verdict={v}" for v in VERDICTS]
    baskets = labelled.select(F.concat(standing_for("tokens", open_tokens, only=True), F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    sets = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).freqItemsets
    sets = sets.withColumns({
        "verdict": F.get(F.filter("items", lambda x: x.isin(marks)), 0),
        "tokens": F.array_sort(F.filter("items", lambda x: ~x.isin(marks)))})
    alone = sets.where("verdict IS NULL").select("tokens", F.col("freq").alias("total"))
    rules = (sets.where("verdict IS NOT NULL AND size(tokens) > 0").join(alone, "tokens")
             .withColumn("confidence", F.col("freq") / F.col("total")).where(F.col("confidence") >= confidence)
             .select("tokens", F.substring_index("verdict", "=", -1).alias("verdict"), "confidence", "freq"))
    for row in sorted(rules.collect(), key=lambda r: (len(r["tokens"]), r["tokens"], r["verdict"])):
        if not any(v == row["verdict"] and c >= row["confidence"] and set(t) <= set(row["tokens"]) for t, v, c, _ in kept):
            kept.append((row["tokens"], row["verdict"], row["confidence"], row["freq"]))
    return sorted(kept, key=lambda r: (-r[2], -r[3], r[0], r[1])), same


def standing_for(tokens: str, same: dict[str, str], only: bool = False) -> Column:
    """The tokens that stand for those in the column, each once; with ``only`` without tokens that none stands for."""
    lookup = F.create_map(*[F.lit(x) for pair in same.items() for x in pair])
    found = F.transform(tokens, lambda t: F.try_element_at(lookup, t) if only else F.coalesce(F.try_element_at(lookup, t), t))
    return F.array_distinct(F.filter(found, lambda x: x.isNotNull()))


def mined_verdict(rules: list[Rule], column: str) -> Column:
    """The verdict of the surest rule whose tokens the column has all of, or NULL."""
    index: dict[str, list[int]] = {}
    for number, (tokens, _, _, _) in enumerate(rules):
        for token in tokens:
            index.setdefault(token, []).append(number)
    lookup = F.create_map(*[x for token, numbers in index.items() for x in (F.lit(token), F.array(*map(F.lit, numbers)))])
    need, verdicts = F.array(*[F.lit(len(r[0])) for r in rules]), F.array(*[F.lit(r[1]) for r in rules])
    met = F.flatten(F.filter(F.transform(column, lambda t: F.try_element_at(lookup, t)), lambda x: x.isNotNull()))
    counts = F.aggregate(F.array_sort(met), F.struct(F.lit(-1).alias("rule"), F.lit(0).alias("met"), F.lit(len(rules)).alias("best")),
                         lambda s, r: _count(s, r, need), lambda s: s["best"])
    return F.get(verdicts, counts)


def _count(state: Column, rule: Column, need: Column) -> Column:
    """One more token of ``rule``; the rules come in order, so the first complete one is the surest."""
    met = F.when(state["rule"] == rule, state["met"] + 1).otherwise(F.lit(1))
    return F.struct(rule.alias("rule"), met.alias("met"),
                    F.when(met == F.get(need, rule), F.least(state["best"], rule)).otherwise(state["best"]).alias("best"))


def judge_urls(pages: DataFrame, rules: dict[str, str], support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """``pages`` with host, path, rule (the listed rule that decided, else NULL) and verdict.
    Columns of those names are replaced."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    seen = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("rule", listed_rule(rules)).withColumn(
        "verdict", F.try_element_at(listed, F.col("rule")))
    mined, same = mine_rules(seen.where("verdict IS NOT NULL").select(url_tokens().alias("tokens"), "verdict"), support, confidence)
    if not mined:
        return seen.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    judged = seen.withColumn("_tokens", url_tokens()).withColumn("_tokens", standing_for("_tokens", same))
    return judged.withColumn("verdict", F.coalesce("verdict", mined_verdict(mined, "_tokens"), F.lit("allow"))).drop("_tokens")
