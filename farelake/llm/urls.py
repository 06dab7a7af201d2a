"""URL filtering based on a site allowlist/blocklist and on association rules mined from labelled URLs.

FP-growth finds the combinations of URL tokens associated with a verdict. Rules with enough support and confidence are
stored in an inverted index keyed by their rarest token, so a URL is only checked against rules indexed by its tokens.
This module uses only built-in functions and joins on URLs; it never reads page content.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from farelake.functions.columns import quoted
from farelake.llm.frames import ascii_lower, sanitize_text
from farelake.operators.joins import broadcast_if_small, materialize_for_join
from farelake.session import checkpoint
from farelake.sources.literals import create_empty_df

ALLOW, BLOCK = "allow", "block"
SITE_RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
MINED_RULES_SCHEMA = {
    "rule_tokens": "array<string>",
    "verdict": "string",
    "confidence": "double",
    "support": "double",
    "index_token": "string",
}

# Captures the host, path and query string after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A domain name has at most this many labels, so longer host suffixes cannot match a site rule.
_MAX_LABELS = 127


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct host, path and query tokens, e.g. ``path:news``, ASCII-lowercased with numbers as ``0``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        normalized = regexp_replace(
            ascii_lower(_extract_url_part(url, group)), "[0-9]+", "0"
        )
        words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def match_site_rules(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` that matches a site rule, with the ``rule`` (host and path) and its ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to the longer host and then to ``block``. Rules with a null field are ignored.
    """
    host = col("host")
    depths = sequence(
        lit(1), least(regexp_count(host, lit(r"\.")) + 1, lit(_MAX_LABELS))
    )
    domains = transform(
        depths, lambda depth: call_function("substring_index", host, lit("."), -depth)
    )
    rules = site_rules.select(
        ascii_lower(host).alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    rule = concat("domain", "prefix")
    return (
        pages.select(
            "url", extract_host("url").alias("host"), extract_path("url").alias("path")
        )
        .select("url", "path", explode(domains).alias("domain"))
        .join(broadcast_if_small(rules), "domain")
        .filter(startswith("path", "prefix"))
        .groupBy("url")
        .agg(
            F.max(
                struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
            ).alias("best")
        )
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_examples: int = 5,
    max_rule_tokens: int = 3,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules from all ``url`` and ``verdict`` rows. The result follows ``MINED_RULES_SCHEMA``.

    A rule must correctly label at least a ``min_support`` fraction of the examples and at least ``min_examples`` of
    them. It is pruned if a rule with a subset of its tokens has equal or higher confidence. Examples are deduplicated,
    and those with a null URL or a verdict other than ``allow`` or ``block`` are ignored. The result is empty if there
    are too few examples.

    FP-growth enumerates every subset of the tokens that many URLs share, so its cost doubles with each such token.
    Tokens that occur in exactly the same examples, such as those of a long path repeated across a site, are therefore
    mined as a single item. URLs that still have more than ``basket_tokens`` frequent tokens bypass FP-growth, and their
    small token subsets are enumerated directly as candidates. Every candidate is then counted over all examples, so
    ``basket_tokens`` affects performance but never the result.
    """
    valid_examples = labelled_urls.select("url", "verdict").filter(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    examples = checkpoint(valid_examples.distinct())
    example_count = examples.count()
    min_count = max(math.ceil(round(min_support * example_count, 6)), min_examples, 1)
    if example_count < min_count:
        return create_empty_df(labelled_urls.sparkSession, MINED_RULES_SCHEMA)
    # Key each example by a short hash to avoid repeating a long URL for each of its tokens.
    keyed_examples = examples.withColumn("example", unhex(md5("url")))
    occurrences = keyed_examples.select(
        "example", "verdict", explode(tokenize_url("url")).alias("token")
    )
    # Until the rules are expanded, each token is represented by a group ID: a hash of the examples that contain it.
    token_group_id = (
        bit_xor(xxhash64("example", "verdict")).cast("string").alias("stand_in")
    )
    frequent_tokens = materialize_for_join(
        occurrences.groupBy("token")
        .agg(count("*").alias("urls"), token_group_id)
        .filter(col("urls") >= min_count)
    )
    baskets = checkpoint(
        occurrences.join(frequent_tokens, "token")
        .groupBy("example", "verdict")
        .agg(sort_array(collect_set("stand_in")).alias("tokens"))
        .drop("example")
    )
    candidates = (
        _generate_candidate_rules(baskets, min_count, max_rule_tokens, basket_tokens)
        .withColumn("stand_in", explode("rule_tokens"))
        .join(frequent_tokens.select("stand_in", "urls").distinct(), "stand_in")
        .groupBy("rule_tokens", "verdict")
        .agg(min_by("stand_in", struct("urls", "stand_in")).alias("index_token"))
    )
    correct_count = F.sum(when(col("label") == col("verdict"), col("examples")))
    rules = (
        _join_matching_rules(
            _count_baskets(baskets).withColumnRenamed("verdict", "label"), candidates
        )
        .groupBy(*candidates.columns)
        .agg(
            correct_count.alias("right"),
            (correct_count / F.sum("examples")).alias("confidence"),
            (correct_count / example_count).alias("support"),
        )
        .filter((col("right") >= min_count) & (col("confidence") >= min_confidence))
    )
    pruned_rules = _drop_redundant_rules(
        checkpoint(rules.select(*MINED_RULES_SCHEMA)), max_rule_tokens
    )
    return _expand_rules(pruned_rules, frequent_tokens, max_rule_tokens)


def classify_urls(
    pages: DataFrame, site_matches: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, site ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to every page.

    ``site_matches`` is the output of ``match_site_rules``, and its verdict takes precedence. Otherwise the mined rule
    with the highest confidence applies; ties go to higher support and then to ``block``. Unmatched URLs, including null
    and malformed ones, are allowed. Duplicate rows are preserved, existing columns with the same names are replaced,
    and empty input gives empty output.
    """
    best_rule = F.max(
        struct(
            "confidence",
            "support",
            "verdict",
            array_join("rule_tokens", " ").alias("tokens"),
        )
    )
    urls = pages.select("url", tokenize_url("url").alias("tokens"))
    mined_matches = (
        _join_matching_rules(urls, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("mined"))
    )
    verdicts = site_matches.join(mined_matches, "url", "full").select(
        "url",
        "rule",
        coalesce("verdict", "mined.verdict").alias("verdict"),
        col("mined.tokens").alias("mined_rule"),
        "mined.confidence",
    )
    added_columns = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
    passthrough_columns = [
        quoted(name) for name in pages.columns if name.lower() not in added_columns
    ]
    return (
        pages.select(*passthrough_columns)
        .join(verdicts, "url", "left")
        .withColumns(
            {
                "host": extract_host("url"),
                "path": extract_path("url"),
                "verdict": coalesce("verdict", lit(ALLOW)),
            }
        )
        .select(*passthrough_columns, *added_columns)
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(sanitize_text(url), _URL_PARTS, group)


def _generate_candidate_rules(
    baskets: DataFrame, min_count: int, max_rule_tokens: int, basket_tokens: int
) -> DataFrame:
    """Return a superset of the ``(rule_tokens, verdict)`` pairs that occur in at least ``min_count`` baskets.

    ``min_count`` is split into one threshold for short baskets and one for long baskets. A pair below both thresholds
    cannot reach ``min_count`` overall.
    """
    is_long = size("tokens") > basket_tokens
    short_count, long_count = baskets.agg(count_if(~is_long), count_if(is_long)).first()
    long_threshold = min(long_count + 1, math.ceil(min_count / 2))
    short_threshold = min_count - long_threshold + 1
    candidates = create_empty_df(baskets.sparkSession, MINED_RULES_SCHEMA).select(
        "rule_tokens", "verdict"
    )
    if short_count >= short_threshold:
        candidates = candidates.union(
            _mine_frequent_itemsets(
                baskets.filter(~is_long),
                (short_threshold - 0.5) / short_count,
                max_rule_tokens,
            )
        )
    if long_count >= long_threshold:
        subsets = _explode_token_subsets(
            _count_baskets(baskets.filter(is_long)), max_rule_tokens
        )
        subset_counts = subsets.groupBy(*candidates.columns).agg(
            F.sum("examples").alias("examples")
        )
        candidates = candidates.union(
            subset_counts.filter(col("examples") >= long_threshold).drop("examples")
        )
    return candidates


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support: float, max_rule_tokens: int
) -> DataFrame:
    """Run FP-growth and return the frequent itemsets made up of a verdict and 1 to ``max_rule_tokens`` tokens."""
    transactions = baskets.select(array_append("tokens", col("verdict")).alias("items"))
    verdicts = lit([ALLOW, BLOCK])
    frequent_itemsets = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    return frequent_itemsets.filter(
        size("items").between(2, max_rule_tokens + 1)
    ).select(
        sort_array(array_except("items", verdicts)).alias("rule_tokens"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    )


def _count_baskets(baskets: DataFrame) -> DataFrame:
    """Collapse identical baskets into one row with an ``examples`` count, so a high-volume site is matched once."""
    return baskets.groupBy("tokens", "verdict").agg(count("*").alias("examples"))


def _explode_token_subsets(df: DataFrame, max_size: int) -> DataFrame:
    """Emit one row per subset of 1 to ``max_size`` ``tokens``, stored in their original order as ``rule_tokens``."""
    subsets_by_size = [
        df.withColumns({"rule_tokens": array().cast("array<string>"), "taken": lit(0)})
    ]
    remaining_tokens = posexplode(
        F.slice("tokens", col("taken") + 1, size("tokens"))
    ).alias("skipped", "token")
    extended_subset = array_append("rule_tokens", col("token")).alias("rule_tokens")
    next_offset = (col("taken") + col("skipped") + 1).alias("taken")
    for _ in range(max_size):
        subsets_by_size.append(
            subsets_by_size[-1]
            .select("*", remaining_tokens)
            .select(*df.columns, extended_subset, next_offset)
        )
    return reduce(lambda acc, subsets: acc.union(subsets), subsets_by_size[1:])


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Use the inverted index to join each row to the rules whose tokens are a subset of its ``tokens``."""
    return (
        df.withColumn("index_token", explode("tokens"))
        .join(materialize_for_join(rules), "index_token")
        .filter(size(array_except("rule_tokens", "tokens")) == 0)
    )


def _drop_redundant_rules(rules: DataFrame, max_rule_tokens: int) -> DataFrame:
    specific_rules = rules.select(
        col("rule_tokens").alias("tokens"),
        "verdict",
        col("confidence").alias("own_confidence"),
    )
    redundant_rules = (
        _explode_token_subsets(specific_rules, max_rule_tokens)
        .filter(size("rule_tokens") < size("tokens"))
        .join(rules, ["rule_tokens", "verdict"])
        .filter(col("confidence") >= col("own_confidence"))
        .select(col("tokens").alias("rule_tokens"), "verdict")
    )
    return rules.join(redundant_rules, ["rule_tokens", "verdict"], "left_anti")


def _expand_rules(
    rules: DataFrame, frequent_tokens: DataFrame, max_rule_tokens: int
) -> DataFrame:
    """Expand token group IDs into one rule per combination of their tokens, indexed by its rarest token."""
    token_columns = [f"token_{position}" for position in range(max_rule_tokens)]
    for position, name in enumerate(token_columns):
        tokens = frequent_tokens.select("stand_in", struct("urls", "token").alias(name))
        rules = rules.withColumn("stand_in", get("rule_tokens", position)).join(
            tokens, "stand_in", "left"
        )
    token_structs = array_compact(array(*token_columns))
    expanded_columns = {
        "rule_tokens": sort_array(token_structs["token"]),
        "index_token": array_min(token_structs)["token"],
    }
    return rules.withColumns(expanded_columns).select(*MINED_RULES_SCHEMA)
