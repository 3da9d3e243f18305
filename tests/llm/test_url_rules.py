import random
import re
from collections import Counter

import pytest

from rowferry.llm.url_rules import apply_url_rules
from tests.llm.support import (
    lowered_words,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import collect_rows

RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_match(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        ("".join(lowered_words(parts[1], "(?s).+")), parts[2]) if parts else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def random_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("/ab\U0010ffff", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(3), random_path(4))
        for _ in range(300)
    ]
    urls = [
        f"http://{random_host(4)}{random_path(6)}{rng.choice(['', '?a', '#/b'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a/b",
        "://",
        "x://A.É",
        "x://a?u=y://ab/",
        "x://a:80/",
        "x://.a/\n",
    ]
    urls += ["x://a.a/" + "a" * 50_000, *["http://ab.a/ab"] * 700]

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "23")
    pages_df = session.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    result_df = apply_url_rules(
        pages_df, session.createDataFrame(rules, RULE_SCHEMA)
    ).drop("page_id")
    assert not uses_python_workers(result_df)
    assert Counter(collect_rows(result_df)) == Counter(
        brute_force_match(url, rules) for url in urls
    )


def test_handles_edge_case_rules_duplicate_rows_and_conflicting_columns(spark):
    urls = [
        ("http://www.example.org",),
        ("http://www.example.org",),
        ("http://myexample.org/",),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(urls, "url string"))
    rules_df = spark.createDataFrame(
        [("allow", "Example.ORG", None), ("allow", None, "/")], RULE_SCHEMA
    )
    result_df = apply_url_rules(pages_df, rules_df, default="block").select(
        "verdict", "rule", "key"
    )
    allowed = ("allow", "example.org", "mine")
    assert sorted(collect_rows(result_df)) == [
        allowed,
        allowed,
        ("block", None, "mine"),
    ]


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    pages_df = spark.createDataFrame([], "url string")
    assert apply_url_rules(pages_df, spark.createDataFrame([], RULE_SCHEMA)).isEmpty()
    with pytest.raises(Exception, match="verdict must be one of"):
        apply_url_rules(
            pages_df, spark.createDataFrame([("maybe", "org", "/")], RULE_SCHEMA)
        )
