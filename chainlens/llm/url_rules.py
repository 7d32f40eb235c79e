"""Allow or block URLs by host and path rules, and by association rules mined from labelled URLs.

Explicit rules come first. For all other URLs, FP-growth finds combinations of
URL tokens (parts of host and path) that are frequent among labelled URLs, and
those that predict a bad label with enough confidence block a URL that contains
them. Each mined rule stands in an inverted index under its rarest tokens, so a
URL meets only the rules that one of its tokens brings up.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.session import materialize

BAD = "label:bad"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in ASCII lower case; empty without ``://`` and for null."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://`` and for null."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, null if none does.

    ``rules`` are ``(verdict, host, path)``. A rule fits its host and all of its
    subdomains if the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                         ).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's suffixes of whole labels, and the words of the path; numbers count as one token."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    words = F.transform(words, lambda word: F.concat(F.lit("path:"), F.regexp_replace(word, r"^\d+$", "0")))
    return F.array_distinct(F.concat(suffixes, words))


def token_groups(baskets: DataFrame, min_baskets: float) -> DataFrame:
    """``name, members``: the tokens in at least ``min_baskets`` baskets, those that always occur together in one group.

    Tokens with the same baskets have the same sums of two 64-bit hashes over them. ``baskets`` has ``basket`` and ``tokens``.
    """
    def mark(seed):
        return F.sum(F.xxhash64("basket", F.lit(seed)).cast("decimal(20,0)")).alias(f"mark{seed}")

    return (baskets.select("basket", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), mark(1), mark(2))
            .where(F.col("n") >= min_baskets).groupBy("n", "mark1", "mark2").agg(F.sort_array(F.collect_list("token")).alias("members"))
            .select(F.col("members")[0].alias("name"), "members"))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_urls: int = 10) -> DataFrame:
    """``tokens, confidence, lift`` of the token combinations that predict a bad label.

    A combination must occur in the share ``min_support`` of the URLs, and in ``min_urls`` of them.
    ``labelled`` has ``tokens`` and the boolean ``bad``; rows with null in either are ignored.
    Tokens that always occur together are mined as one, as each combination of them would say the same: ``tokens`` is an
    array of such groups, and a URL meets the rule with one token of each.
    """
    rows = labelled.where("tokens IS NOT NULL AND bad IS NOT NULL").select("tokens", "bad")
    rows = materialize(rows, "labelled-urls").withColumn("basket", F.monotonically_increasing_id())
    n = rows.count()
    least = min(1.0, max(min_support, min_urls / max(1, n)))
    groups = materialize(token_groups(rows, least * n * (1 - 1e-9)), "token-groups")
    # A group's first token stands for it, since it occurs wherever the others do.
    named = rows.select("basket", "bad", F.explode_outer("tokens").alias("name")).join(groups.select("name", F.lit(True).alias("own")), "name", "left")
    baskets = named.groupBy("basket", "bad").agg(F.collect_set(F.when(F.col("own"), F.col("name"))).alias("items"))
    baskets = baskets.select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items"))
    rules = FPGrowth(minSupport=least, minConfidence=min_confidence).fit(baskets).associationRules
    rules = rules.where(F.array_contains("consequent", BAD) & (F.col("lift") > 1)).withColumn("rule", F.xxhash64(F.array_sort("antecedent")))
    return (rules.withColumn("name", F.explode("antecedent")).join(groups, "name")
            .groupBy("rule", "confidence", "lift").agg(F.collect_list("members").alias("tokens")).drop("rule"))


def blocked_by_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``key`` of the ``urls(key, tokens)`` that contain a token of each group of some rule."""
    uses = rules.select(F.explode(F.flatten("tokens")).alias("token")).distinct()
    tokens = urls.select("key", "tokens", F.explode("tokens").alias("token"))
    counts = tokens.join(uses, "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # Each rule stands under the tokens of its rarest group; a token that no URL has counts zero.
    groups = (rules.withColumn("rule_id", F.xxhash64(F.array_sort("tokens"))).withColumn("members", F.explode("tokens"))
              .withColumn("token", F.explode("members")).join(counts, "token", "left")
              .groupBy("rule_id", "members").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n"), F.first("tokens").alias("rule_tokens")))
    rarest = (groups.groupBy("rule_id").agg(F.min(F.struct("n", "members")).alias("least"), F.first("rule_tokens").alias("rule_tokens"))
              .select(F.explode("least.members").alias("token"), "rule_tokens"))
    index = materialize(rarest, "url-rules")
    met = F.forall("rule_tokens", lambda members: F.arrays_overlap(members, F.col("tokens")))
    return tokens.join(index, "token").where(met).select("key").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]], min_support: float = 0.002,
               min_confidence: float = 0.8, labelled_by: str = "page_id") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages``.

    ``labels`` has the boolean ``bad`` and the column ``labelled_by``, by which
    it belongs to ``pages``. ``rule`` is the explicit
    rule that decided, else null. Null and malformed URLs have an empty host and
    path, and are allowed unless a mined rule blocks them; repeated rows stay.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = (pages.select(F.col(labelled_by).alias("label_id"), host.alias("host"), path.alias("path"))
                .join(labels.where("bad IS NOT NULL").select(F.col(labelled_by).alias("label_id"), "bad"), "label_id")
                .select(tokens.alias("tokens"), "bad"))
    key = F.struct("host", "path")
    open_urls = judged.where("found IS NULL").select(key.alias("key")).distinct()
    open_urls = open_urls.withColumn("tokens", url_tokens(F.col("key.host"), F.col("key.path")))
    blocked = blocked_by_rules(open_urls, materialize(mine_rules(labelled, min_support, min_confidence), "mined-rules"))
    blocked = materialize(blocked.select(F.col("key.host").alias("bad_host"), F.col("key.path").alias("bad_path")),
                          "blocked-urls")
    met = F.col("found").isNull() & (F.col("host") == F.col("bad_host")) & (F.col("path") == F.col("bad_path"))
    return judged.join(blocked, met, "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow")).alias("verdict"))
