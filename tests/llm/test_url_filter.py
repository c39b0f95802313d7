from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationwx.llm.queries import URL_RULES
from stationwx.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, filter_urls
from tests.llm.made_up import documents

hosts = st.text("ab.", max_size=4)
paths = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
rules = st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths)

URL_VERDICT_CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("a.net/en/", "", "", None, ALLOW),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net/", "a.net", "/", "net/", BLOCK),
    ("http://a.net/", "a.net", "/", "net/", BLOCK),
    (
        "http://É.Example.NET/en/A?u=x://y#z",
        "É.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://badexample.com/de/", "badexample.com", "/de/", None, ALLOW),
    ("http://example.com#/de/", "example.com", "", None, ALLOW),
    ("://example.com/de/" + "x/" * 50_000, "example.com", "/de/" + "x/" * 50_000)
    + ("example.com/de/", BLOCK),
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(rules, max_size=12), hosts, paths)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        (len(rule.host + rule.path), rule.verdict, rule.host + rule.path)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    _, verdict, rule_text = max(matches, default=(0, None, None))
    assert RuleTrie(rules).match(host, path) == (rule_text, verdict)


@pytest.mark.parametrize("rules_per_trie", [1, 100])
def test_edge_case_url_verdicts_are_independent_of_trie_count(spark, rules_per_trie):
    pages_df = documents(
        spark,
        [row[0] for row in URL_VERDICT_CASES],
        host="old",
        Verdict="old",
        best="mine",
    )
    verdicts_df = filter_urls(
        pages_df, URL_RULES, url="text", rules_per_trie=rules_per_trie
    )
    rows = verdicts_df.where("best = 'mine'").orderBy("doc_id").collect()
    assert [
        (row.text, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == URL_VERDICT_CASES


def test_default_verdict_applies_without_rules(spark):
    verdicts_df = filter_urls(
        documents(spark, ["http://a.org/"]), [], default=BLOCK, url="text"
    )
    assert verdicts_df.first().verdict == BLOCK


def test_rule_path_requires_leading_slash():
    with pytest.raises(ValueError, match="valid rule"):
        Rule(BLOCK, "example.org", "en/")
