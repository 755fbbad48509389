"""Test the token-indexed URL filter against brute-force rule matching. All URLs are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from gallerypulse.llm import jobs
from gallerypulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
    site_rule,
)
from gallerypulse.statements import load_statement
from tests.llm import corpora
from tests.llm.corpora import make_text_df, count_rows, with_clashing_columns
from tests.support import assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/1",
    "://",
    "http://net/",
    "http://example.net",
    "http://example.net?/en/",
    "http://example.net:8080/x",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://example.com/de",
    "http://a.example.com/de/\n1",
    "http://example.com/x?u=http://example.net/",
    "http://İ.ÄB.org/fr/",
    "http://casino-win.example.org/fr/1",
    "http://m.casino-win.example.org/en/1",
    "http://roads.example.com/casino/",
    "http://example.com/de/" + "long/" * 20_000,
]


def matches_pattern(pattern: str, url: str) -> bool:
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern).groups()
    wildcards = {"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}
    anchor = {"": "", "|": "^", "||": r"^([^/?#]*\.)?"}[start]
    body_regex = "".join(
        wildcards.get(character, re.escape(character)) for character in body
    )
    return bool(re.search(anchor + body_regex + "$" * len(end), url))


def test_random_patterns(spark):
    rng = random.Random(1)

    def make_random_string(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    hosts = [make_random_string("ad ads x . -", 4) for _ in range(1_500)]
    urls = [
        host + "/" + make_random_string("ad AD x 1 / . ? ( + é", 6) for host in hosts
    ]
    patterns = {
        rng.choice(["", "|", "||"])
        + make_random_string("ad AD x 1 / . ? ( + é * ^", 6)
        + rng.choice(["", "|"])
        for _ in range(300)
    }
    verdicts = rng.choices([ALLOW, BLOCK], k=len(patterns))
    rules = [
        Rule(p, p, verdict, len(p) % 2)
        for p, verdict in zip(sorted(patterns), verdicts)
    ]
    rules = [rule for rule in rules if len(rule.pattern) > 3]
    expected = Counter()
    for page_id, url in enumerate(urls):
        matches = (rule for rule in rules if matches_pattern(rule.pattern, url))
        candidates = [
            (rule.priority, len(rule.pattern), rule.verdict, rule.name)
            for rule in matches
        ]
        expected[page_id, *max(candidates, default=(0, 0, ALLOW, None))[2:]] += 1
    pages_df = make_text_df(
        spark, [(n, f"http://{url}") for n, url in enumerate(urls)], "page_id url"
    )
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, rules))
    assert len({name for *_, name in expected}) > 20
    assert count_rows(verdicts_df, "page_id", "verdict", "rule") == expected


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(spark, samples, tmp_path, kind):
    folder = samples / "sf0.1" if kind == "sample" else tmp_path
    if kind != "sample":
        rows = (
            [*enumerate(EDGE_CASE_URLS), *enumerate(EDGE_CASE_URLS), (None, None)]
            if kind == "odd"
            else []
        )
        make_text_df(spark, rows, "page_id url").write.parquet(
            str(folder / "pages.parquet")
        )
    with duckdb.connect() as conn:
        conn.register(
            "pages", spark.read.parquet(str(folder / "pages.parquet")).toArrow()
        )
        expected = pa.table(conn.sql(load_statement("url_verdicts")))
    assert_same_rows(jobs.url_verdicts(spark, str(folder)), expected)


def test_edge_case_rules_and_clashing_columns(spark):
    urls = [(1, "http://a.b/"), (2, "http://c/")]
    pages_df = with_clashing_columns(make_text_df(spark, urls, "page_id url"))
    rules = [site_rule(ALLOW, "B"), site_rule(BLOCK, "b"), site_rule(BLOCK, "b")]
    rules += [
        Rule("none", None, BLOCK),
        Rule("blank", "", BLOCK),
        Rule("vague", "*", "maybe"),
    ]
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, rules))
    expected = [(1, "b/", BLOCK), (2, None, ALLOW)]
    assert count_rows(verdicts_df, "page_id", "rule", "verdict") == Counter(expected)
    corpora.assert_keeps_columns(verdicts_df, "rule")
    assert count_rows(
        apply_url_rules(pages_df, create_rule_table(spark, []), BLOCK), "verdict"
    ) == {(BLOCK,): 2}
    with pytest.raises(ValueError):
        site_rule(BLOCK, "*.b")
