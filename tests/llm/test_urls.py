import random

import pytest
from pyspark.sql.functions import lit

from starmart.llm import urls
from starmart.llm.jobs import ALLOWED_URLS, BLOCKED_URLS
from starmart.llm.urls import RuleTrie, classify_urls
from tests.llm.support import sorted_rows, create_df

RULES = RuleTrie(ALLOWED_URLS, BLOCKED_URLS)

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/x?a=/b#c",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/1837/",
        "example.org",
        "/en/1837/",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://É.example.com/de/\n", "É.example.com", "/de/\n", "com/de/", "block"),
    ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
    ("http://me@example.com:80/de/", "me@example.com:80", "/de/", None, "allow"),
    ("x?to=ftp://com/fr/http://b", "com", "/fr/http://b", "com/fr/", "allow"),
    (
        "http://com/de/" + "a/" * 100_000,
        "com",
        "/de/" + "a/" * 100_000,
        "com/de/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_each_url_by_longest_matching_rule(spark):
    pages_df = create_df(spark, [case[:1] for case in CASES] * 2, "url string")
    classified_df = classify_urls(
        pages_df.withColumns({"host": lit(1), "rule": lit(2)}), RULES
    )
    assert classified_df.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted_rows(classified_df) == sorted_rows(CASES * 2)
    assert classify_urls(pages_df.limit(0), RULES).collect() == []


def test_bare_host_normalization_and_default_block_verdict(spark):
    pages_df = create_df(
        spark,
        [("http://me:pw@example.com.:80/fr/",), ("http://example.net/",)],
        "url string",
    )
    classified_df = classify_urls(
        pages_df, RULES, default="block", bare_host=True, keep=[]
    )
    assert sorted_rows(classified_df) == [
        ("example.com", "/fr/", "com/fr/", "allow"),
        ("example.net", "/", None, "block"),
    ]


def test_trie_matches_linear_scan():
    def generate_host_and_path():
        path = "".join(rng.choices("ab/", k=rng.randrange(5)))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))),
            path and f"/{path[1:]}",
        )

    rng = random.Random(6)
    allowlist, blocklist = (
        [generate_host_and_path() for _ in range(25)] for _ in range(2)
    )
    trie = RuleTrie(
        ["".join(rule) for rule in allowlist], ["".join(rule) for rule in blocklist]
    )
    for host, path in (generate_host_and_path() for _ in range(3000)):
        matching_rules = [
            rule
            for rule in allowlist + blocklist
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules, key=lambda rule: tuple(map(len, rule)), default=None
        )
        assert trie.match(host, path) == (
            longest_match
            and (
                "".join(longest_match),
                "block" if longest_match in blocklist else "allow",
            )
        )


def test_rejects_rules_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(urls, "MAX_RULE_CHARS", 10)
    with pytest.raises(ValueError, match="characters"):
        RuleTrie(block=["example.org/"])
