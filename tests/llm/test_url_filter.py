"""Tests that hash index lookups match a linear scan of the URL rules. All URLs are synthetic."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash

from tests.support import assert_results_equal, get_physical_plan, run_sql
from wardlight.llm.queries import URL_RULES, url_verdicts
from wardlight.llm.queries_sql import URL_VERDICTS
from wardlight.llm.url_filter import (
    RULE_FILE_LAYOUT,
    MemoryMappedRuleIndex,
    apply_url_rules,
    write_rule_index,
)
from wardlight.sources.tables import create_small_dataframe


def run_url_filter(spark, path, rules, urls, **options):
    write_rule_index(
        create_small_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        path,
        **options,
    )
    pages_df = create_small_dataframe(
        spark,
        [(url, "clash", "clash") for url in urls],
        "url string, host string, verdict string",
    )
    return [
        tuple(row)
        for row in apply_url_rules(pages_df, path)
        .select("host", "path", "rule", "verdict")
        .collect()
    ]


def test_edge_case_urls_get_expected_verdicts(spark, work):
    long_host = "a." * 100_000 + "net"
    expected = {
        "https://WWW.Example.COM/en/x?y=/es/": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#z": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.NET/fr/\n😀": ("É.net", "/fr/\n😀", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "a?b=x://net/es/y://com/": ("net", "/es/y://com/", "net/es/", "block"),
        f"://{long_host}/es/": (long_host, "/es/", "net/es/", "block"),
        **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None, "allow")),
    }
    assert run_url_filter(spark, work, URL_RULES, [*expected, *expected]) == [
        *expected.values(),
        *expected.values(),
    ]


def test_multi_file_index_matches_linear_scan(spark, work):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "bb", "é", "dd"], k=rng.randint(1, 5)))
        return host, "/" + "".join(rng.choices("xü/", k=rng.randint(0, 5)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(1500)
    }
    urls = [generate_host_and_path() for _ in range(600)]

    def get_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            rules.get(longest_match, "allow"),
        )

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    actual = run_url_filter(
        spark,
        work,
        rule_rows,
        [f"http://{host}{path}" for host, path in urls],
        rules_per_file=300,
    )
    assert actual == [get_expected_row(*url) for url in urls]
    assert len(list(Path(work).glob("part-*"))) > 3


def test_hash_collisions_do_not_cause_false_matches(tmp_path):
    # Build a synthetic index in which all three keys share the digest of b.org.
    digest = np.uint64(xxhash.xxh64_intdigest(b"b.org", 42)).astype(np.int64)
    for keys, verdict in [(b"a.orgb.orgc.org", 0), (b"a.orgx.orgc.org", -1)]:
        sections = {
            "digests": [digest] * 3,
            "borders": [0, 5, 10, 15],
            "blocks": [1, 0, 1],
            "keys": list(keys),
        }
        index_path = tmp_path / keys.decode()
        index_path.write_bytes(
            RULE_FILE_LAYOUT.pack(longest_key=[5], path_lengths=[0], **sections)
        )
        assert MemoryMappedRuleIndex([index_path]).find([b"b.org"]).tolist() == [
            verdict
        ]


def test_handles_edge_case_rules_and_empty_inputs(spark, work):
    rules = [
        ("A.org", None, "allow"),
        ("a.org", "", "block"),
        (None, "/", "block"),
        ("org", "/long/path", None),
    ]
    assert run_url_filter(spark, f"{work}/odd", rules, ["x://b.a.org"]) == [
        ("b.a.org", "", "a.org", "block")
    ]
    assert run_url_filter(spark, f"{work}/none", [], ["x://a.org/"]) == [
        ("a.org", "/", None, "allow")
    ]
    assert run_url_filter(spark, f"{work}/unused", rules, []) == []
    with pytest.raises(ValueError, match="expected a host"):
        run_url_filter(spark, f"{work}/wrong", [("a.org", "en", "block")], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_url_verdicts_match_sql_without_shuffle(spark, samples, folder):
    if not (samples / folder).exists():
        pytest.skip("the samples have no folder of odd rows")
    result_df = url_verdicts(spark, str(samples / folder))
    plan = get_physical_plan(result_df)
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    )
    assert_results_equal(result_df, run_sql(samples / folder, URL_VERDICTS))
