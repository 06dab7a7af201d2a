"""Test site rules against the reference SQL and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from farelake.llm import queries, urls
from farelake.sources.literals import create_literal_df, create_empty_df
from tests.llm.support import (
    TABLE_SCHEMAS,
    run_reference_sql,
    create_dataframe,
    with_conflicting_columns,
    write_corpus_dataset,
)
from tests.support import assert_tables_equal, to_multiset

LABELLED_URL_SCHEMA = pa.schema({"url": pa.string(), "verdict": pa.string()})
RULE_COLUMNS = ("array_join(rule_tokens, ' ')", "verdict", "confidence")
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://example.org",
    "HTTP://WWW.Example.ORG/es/x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org/en/12?x=/es/#://com/de/",
    "http://org/",
    "http://example.com:80/de/",
    "a://É.com/de/\nb://example.org/es/",
    "http://example.com?next=/de/",
    "://" + "a." * 20_000 + "com/de/" + "b/" * 20_000,
]


def generate_labelled_urls(seed, count):
    """Generate (url, verdict) pairs, blocked only if the host contains "free" and the path contains "bonus"."""
    rng = random.Random(seed)
    url_parts = [
        (rng.choice(["free", "news", "shop"]), rng.choice(["bonus", "help", "list"]))
        for _ in range(count)
    ]
    verdicts = {("free", "bonus"): "block"}
    return [
        (
            f"http://{host}.test/{path}/{rng.randrange(10**9)}",
            verdicts.get((host, path), "allow"),
        )
        for host, path in url_parts
    ]


@pytest.mark.parametrize("dataset", ["generated", "odd"])
def test_site_rules_match_reference_sql(spark, small, tmp_path, dataset):
    pages = [(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)]
    data_dir = (
        small if dataset == "generated" else write_corpus_dataset(tmp_path, pages=pages)
    )
    verdicts_df = queries.url_verdicts(spark, data_dir)
    site_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_tables_equal(
        site_verdicts_df, run_reference_sql("site_rule_verdicts", data_dir)
    )
    assert set(to_multiset(verdicts_df, "verdict")) == {"allow", "block"}


@pytest.fixture(scope="module")
def rules(spark):
    invalid_rows = [
        (None, "block"),
        ("http://news.test/", None),
        ("http://news.test/", "maybe"),
    ]
    return urls.mine_rules(
        create_dataframe(
            spark,
            generate_labelled_urls(0, 300) * 2 + invalid_rows,
            LABELLED_URL_SCHEMA,
        )
    )


def brute_force_rules(labelled_urls):
    """Compute the expected rules by counting every combination of up to three tokens in each distinct example."""
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in set(labelled_urls):
        _, _, host, *path, _ = url.split("/")
        tokens = {
            *(f"host:{word}" for word in host.split(".")),
            *(f"path:{word}" for word in [*path, "0"]),
        }
        for itemset in (
            frozenset(subset)
            for size in (1, 2, 3)
            for subset in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    strong_rules = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in rule_counts.items()
        if count >= max(5, 0.9 * itemset_counts[rule[0]])
    }
    return {
        (" ".join(sorted(tokens)), verdict, confidence): 1
        for (tokens, verdict), confidence in strong_rules.items()
        if not any(
            other < tokens and strong_rules.get((other, verdict), 0) >= confidence
            for other in itemset_counts
        )
    }


def test_mined_rules_match_brute_force(rules):
    expected = brute_force_rules(generate_labelled_urls(0, 300))
    assert to_multiset(rules, *RULE_COLUMNS) == expected
    assert ("host:free path:bonus", "block", 1.0) in expected


@pytest.mark.parametrize("basket_tokens", [0, 3, 12])
def test_mines_all_rules_from_long_urls(spark, basket_tokens):
    """Two tokens predict the verdict only in combination, while fourteen others each correlate with it."""
    rng = random.Random(0)
    labelled_urls = []
    for i in range(240):
        host = ["east", "west"][i % 2]
        word = ["up", "down"][i // 2 % 2]
        is_blocked = (host == "east") == (word == "up")
        padding = "a/b/c/d/e/f/g/h/i/j/k/l/m/n/" * (is_blocked or rng.random() < 0.5)
        labelled_urls.append(
            (
                f"http://{host}.test/{word}/{padding}{i}",
                "block" if is_blocked else "allow",
            )
        )
    # This rule reaches the minimum support of five only if short and long URLs are counted together.
    paths = ["", "", "", "a/b/c/d/e/f/g/h/i/j/k/l/", "c/d/e/f/g/h/i/j/k/l/m/n/"]
    labelled_urls += [
        (f"http://rare.test/{path}{i}", "block") for i, path in enumerate(paths)
    ]
    expected = brute_force_rules(labelled_urls)
    assert {
        ("host:east path:up", "block", 1.0),
        ("host:rare", "block", 1.0),
    } <= expected.keys()
    mined_rules_df = urls.mine_rules(
        create_dataframe(spark, labelled_urls, LABELLED_URL_SCHEMA),
        basket_tokens=basket_tokens,
    )
    assert to_multiset(mined_rules_df, *RULE_COLUMNS) == expected


def test_classify_urls_applies_site_rules_before_mined_rules(spark, rules):
    expected = generate_labelled_urls(1, 50) * 2 + [
        ("http://free.trusted.test/bonus/1", "allow"),
        (None, "allow"),
        ("?", "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, [(None, url, None) for url, _ in expected], TABLE_SCHEMAS["pages"]
        )
    )
    site_rules_df = create_literal_df(
        spark,
        [("Trusted.test", "/", "allow"), (None, "/", "block")],
        urls.SITE_RULES_SCHEMA,
    )
    assert to_multiset(
        urls.classify_urls(
            pages_df, urls.match_site_rules(pages_df, site_rules_df), rules
        ),
        "url",
        "verdict",
    ) == Counter(expected)


def test_skewed_host_with_long_urls_avoids_combinatorial_explosion(spark):
    path = "/".join(first + second for first in "abcdefgh" for second in "abcde")
    skewed_rows = [(f"http://hot.test/{path}/{i}", "block") for i in range(100)]
    labelled_df = create_dataframe(
        spark, skewed_rows + generate_labelled_urls(0, 200), LABELLED_URL_SCHEMA
    )
    site_matches_df = urls.match_site_rules(
        labelled_df, create_empty_df(spark, urls.SITE_RULES_SCHEMA)
    )
    assert to_multiset(
        urls.classify_urls(labelled_df, site_matches_df, urls.mine_rules(labelled_df)),
        "url",
        "verdict",
    ) == to_multiset(labelled_df)


def test_always_cooccurring_tokens_are_mined_as_one_item(spark):
    """Mining these thousands of tokens individually would produce ten billion combinations."""
    words = ["x" + "".join(letters) for letters in product("abcdefgh", repeat=4)]
    long_urls = [(f"http://site.test/{'/'.join(words)}/{i}", "block") for i in range(6)]
    short_urls = [(f"http://site.test/{i}", "allow") for i in range(6)]
    mined_rules_df = urls.mine_rules(
        create_dataframe(spark, long_urls + short_urls, LABELLED_URL_SCHEMA)
    )
    assert to_multiset(mined_rules_df, *RULE_COLUMNS) == {
        (f"path:{word}", "block", 1.0): 1 for word in words
    }
