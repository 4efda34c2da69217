import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywheel.llm import jobs
from tallywheel.llm.url_filter import RULES_SCHEMA, RuleTrie, apply_url_rules
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import run_statement, with_conflicting_columns
from tests.support import assert_same_table

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=3).map(".".join)
PATHS = st.text("/ab", max_size=5)

# Synthetic URLs mapped to their expected host, path, matched rule and verdict.
CASES = {
    "https://WWW.Example.NET/en/1?x=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net#/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "a://É.org/fr/\n://b": ("É.org", "/fr/\n://b", "org/fr/", "allow"),
    "http://"
    + "a." * 3000
    + "net"
    + "/b" * 3000: ("a." * 3000 + "net", "/b" * 3000, "net/", "block"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def judged(spark, urls, rules=jobs.URL_RULES, **options):
    urls_df = with_conflicting_columns(
        create_small_df(spark, [(url,) for url in urls], "url string"), "match", "host"
    )
    return apply_url_rules(
        urls_df, create_small_df(spark, rules, RULES_SCHEMA), **options
    ).collect()


@given(
    st.lists(st.tuples(HOSTS, PATHS, st.sampled_from(["allow", "block"])), max_size=12),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matching_rules = [
        (h, p, v)
        for h, p, v in rules
        if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)
    ]
    expected = max(
        ((len(h + p), len(h), v, h + p) for h, p, v in matching_rules), default=None
    )
    assert RuleTrie(rules).best_match(host, path) == expected


@pytest.mark.parametrize("trie_chars", [1000, 16])
def test_handles_edge_case_and_duplicate_urls_with_single_or_multiple_tries(
    spark, trie_chars
):
    rows = judged(spark, list(CASES) * 2, trie_chars=trie_chars)
    assert len(rows) == 2 * len(CASES)
    assert {row.url: row[-4:] for row in rows} == CASES
    assert {row.match for row in rows} == {"mine"}


def test_bare_hosts_strips_credentials_port_and_trailing_dot(spark):
    [row] = judged(spark, ["http://someone@example.com.:8080/de/x"], bare_hosts=True)
    assert (row.host, row.verdict) == ("example.com", "block")


def test_handles_empty_rules_and_empty_input(spark):
    assert [
        row.verdict
        for row in judged(spark, ["http://a.net/"], rules=[], default="block")
    ] == ["block"]
    assert judged(spark, []) == []


def test_rejects_invalid_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        judged(spark, [], rules=[("net", "/", None)])


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        jobs.filter_urls(spark, medium_dir), run_statement(medium_dir, "url_verdicts")
    )
