"""Allow or block pages by URL, using explicit rules first and rules mined from labelled data as a fallback.

FP-growth finds the URL token itemsets that are frequent for each label. Itemsets that predict the
label well enough become association rules. An inverted index keys each rule by its rarest token,
so a URL is only checked against rules whose rarest token it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import skew_safe_join, stored

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_URL_PART_GROUPS = {"host": 1, "path": 2, "query": 3}


class ListedRule(NamedTuple):
    """An explicit rule matching URLs on ``host`` (lowercase) or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds and size limits for rule mining.

    A rule must correctly classify at least a ``min_support`` fraction of the labelled URLs, and at least
    ``min_urls`` URLs. Its confidence must reach both ``min_confidence`` and ``min_lift`` times the base
    rate of its verdict.

    ``rule_tokens`` is the maximum number of tokens per rule. ``basket_tokens`` is the maximum per
    FP-growth basket and does not affect the result.
    """

    min_support: float = 0.002
    min_urls: int = 10
    min_confidence: float = 0.8
    min_lift: float = 1.1
    rule_tokens: int = 3
    basket_tokens: int = 9

    def __post_init__(self):
        if not 1 <= self.rule_tokens <= self.basket_tokens:
            raise ValueError("rule_tokens must be positive and at most basket_tokens")


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Classify pages by ``url``, adding ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict``.

    ``rule`` is the host and path of the longest matching listed rule, and determines the verdict. The
    fallback is ``mined_rule``: the tokens of the matching :func:`mine_url_rules` rule with the highest
    confidence, then support. Blocking rules win ties. A URL that is null or has no ``://`` gets an
    empty host and path and the default verdict. Each distinct URL is evaluated once.
    """
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    matches = _match_listed_rules(urls, listed_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    best_matches = matches.groupBy("url").agg(
        F.max("listed").alias("listed"), F.max("mined").alias("mined")
    )
    verdicts = best_matches.select(
        "url",
        F.col("listed.name").alias("rule"),
        F.col("mined.name").alias("mined_rule"),
        F.coalesce("listed.verdict", "mined.verdict").alias("verdict"),
    )
    parsed = pages.drop("rule", "mined_rule", "verdict").withColumns(
        {"host": _host(), "path": _part("path")}
    )
    classified = skew_safe_join(parsed, verdicts, ["url"], "left")
    return classified.withColumn(
        "verdict", F.coalesce("verdict", F.lit(default_verdict))
    )


def mine_url_rules(
    labelled: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine association rules from the ``url`` and ``blocked`` columns of all rows.

    Each rule has ``tokens`` (rarest first), ``verdict``, ``confidence`` and ``support``. Rows with a
    null in either input column are dropped, and the rest are deduplicated.
    """
    deduplicated = labelled.select("url", "blocked").dropna().distinct()
    examples = stored(deduplicated.withColumn("tokens", url_tokens()), "labelled-urls")
    total_count, blocked_count = examples.agg(
        F.count("*"), F.count_if("blocked")
    ).first()
    min_count = max(settings.min_urls, settings.min_support * total_count, 1)
    if total_count < min_count:
        schema = {
            "tokens": "array<string>",
            "verdict": "string",
            "confidence": "double",
            "support": "double",
        }
        return examples.limit(0).select(
            *(F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
        )

    pruned = stored(_find_frequent_tokens(examples, min_count), "reduced-urls")
    candidates = stored(
        _mine_candidate_rules(
            stored(_build_baskets(pruned, settings), "baskets"), min_count, settings
        ),
        "candidates",
    )
    # An itemset can appear in several baskets of the same URL, so recount the candidates against the URLs.
    matches = _join_matching_rules(pruned.groupBy("held", "label").count(), candidates)
    correct = F.sum(F.when(F.col("label") == F.col("verdict"), F.col("count")))
    rules = matches.groupBy("tokens", "verdict").agg(
        correct.alias("right"), (correct / F.sum("count")).alias("confidence")
    )
    base_rate = (
        F.when(F.col("verdict") == BLOCK, blocked_count).otherwise(
            total_count - blocked_count
        )
        / total_count
    )
    min_confidence = F.greatest(
        F.lit(settings.min_confidence), settings.min_lift * base_rate
    )
    accepted = rules.where(
        (F.col("right") >= min_count) & (F.col("confidence") >= min_confidence)
    )
    tokens = F.transform("tokens", lambda item: F.substring_index(item, " ", -1)).alias(
        "tokens"
    )
    return stored(
        accepted.select(
            tokens,
            "verdict",
            "confidence",
            (F.col("right") / total_count).alias("support"),
        ),
        "url-rules",
    )


def url_tokens() -> Column:
    """Split ``url`` into distinct lowercase alphanumeric tokens, prefixed by URL part, as in ``host:www``."""

    def tokenize_part(part: str) -> Column:
        words = F.regexp_extract_all(F.lower(_part(part)), F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PART_GROUPS)))


def _part(name: str) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PATTERN, _URL_PART_GROUPS[name]
    )


def _host() -> Column:
    return F.translate(_part("host"), ascii_uppercase, ascii_lowercase)


def _find_frequent_tokens(examples: DataFrame, min_count: float) -> DataFrame:
    """Return each example's ``label`` and frequent tokens (``held``), each prefixed with its count for sorting."""
    tokens = examples.select("url", "blocked", F.explode_outer("tokens").alias("token"))
    counts = tokens.dropna().groupBy("token").count().where(F.col("count") >= min_count)
    frequent = stored(
        counts.select(
            "token", F.format_string("%019d %s", "count", "token").alias("item")
        ),
        "tokens",
    )
    items_by_url = skew_safe_join(tokens, frequent, ["token"], "left").groupBy(
        "url", "blocked"
    )
    label = F.when(F.col("blocked"), BLOCK).otherwise(ALLOW).alias("label")
    return items_by_url.agg(F.sort_array(F.collect_list("item")).alias("held")).select(
        "held", label
    )


def _build_baskets(examples: DataFrame, settings: MiningSettings) -> DataFrame:
    """Build bounded ``items`` baskets so that the label and tokens of any rule a URL supports share a basket.

    FP-growth enumerates all 2 ** n subsets of a frequent itemset of size n. To bound n, a URL's tokens
    are split into groups, and each combination of ``rule_tokens`` groups becomes one basket.
    A URL with few frequent tokens produces a single basket.
    """
    group_size = settings.basket_tokens // settings.rule_tokens
    num_groups = F.greatest(
        F.ceil(F.size("held") / group_size).cast("int"), F.lit(settings.rule_tokens)
    )
    baskets = examples.withColumns({"items": F.array("label"), "group": F.lit(-1)})
    for remaining in range(settings.rule_tokens, 0, -1):
        baskets = baskets.withColumn(
            "group", F.explode(F.sequence(F.col("group") + 1, num_groups - remaining))
        )
        baskets = baskets.withColumn(
            "items",
            F.concat(
                "items", F.slice("held", F.col("group") * group_size + 1, group_size)
            ),
        )
    return baskets.select("items")


def _mine_candidate_rules(
    baskets: DataFrame, min_count: float, settings: MiningSettings
) -> DataFrame:
    """Return the ``tokens`` and ``verdict`` combinations that occur in at least ``min_count`` baskets."""
    # Spark rounds support * count up, so subtract an epsilon to keep itemsets with exactly min_count occurrences.
    itemsets = (
        FPGrowth(minSupport=(min_count - 1e-6) / baskets.count())
        .fit(baskets)
        .freqItemsets
    )
    candidates = itemsets.where(F.size("items").between(2, settings.rule_tokens + 1))
    # Tokens start with a digit, so the verdict sorts last.
    items = F.sort_array("items")
    tokens = F.slice(items, 1, F.size(items) - 1)
    verdict = F.element_at(items, -1)
    return candidates.where(verdict.isin(ALLOW, BLOCK)).select(
        tokens.alias("tokens"), verdict.alias("verdict")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of the row's ``held`` tokens."""
    index = rules.withColumn("token", F.col("tokens")[0])
    candidates = df.withColumn("token", F.explode("held")).join(index, "token")
    return candidates.where(F.size(F.array_except("tokens", "held")) == 0)


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    matches = _join_matching_rules(urls.withColumn("held", url_tokens()), mined_rules)
    name = F.array_join("tokens", " ").alias("name")
    return matches.select(
        "url", F.struct("confidence", "support", "verdict", name).alias("mined")
    )


def _match_listed_rules(
    urls: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    schema = pa.schema([(name, pa.string()) for name in ListedRule._fields])
    rules = urls.sparkSession.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in listed_rules], schema)
    )
    depths = sorted({rule.host.count(".") + 1 for rule in listed_rules} | {1})
    parsed = urls.select(
        "url", _host().alias("full_host"), _part("path").alias("full_path")
    )
    domains = F.array_distinct(
        F.array(*(F.substring_index("full_host", ".", -depth) for depth in depths))
    )
    host_matches = parsed.withColumn("host", F.explode(domains)).join(rules, "host")
    matches = host_matches.where(F.startswith("full_path", "path")).withColumn(
        "name", F.concat("host", "path")
    )
    return matches.select(
        "url",
        F.struct(F.length("name").alias("length"), "verdict", "name").alias("listed"),
    )
