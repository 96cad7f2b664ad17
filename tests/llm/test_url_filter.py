"""Test URL filtering with both the lookup and join strategies. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from cartledger.llm import url_filter
from cartledger.llm.url_filter import drop_blocked, apply_url_rules
from cartledger.schemas import build_schema
from tests.llm import plain
from tests.llm.corpora import with_colliding_columns, with_colliding_values
from tests.support import assert_same_rows, make_df, get_physical_plan

PAGE_SCHEMA = build_schema(page_id="long", url="string")
RULE_SCHEMA = build_schema(host="string", path="string", verdict="string")

RULES = [
    ("test", "/", "block"),
    ("A.test", "/a/", "allow"),
    ("b.a.test", "/", "block"),
    ("b.test", None, "allow"),
    ("é.invalid", "/é", "allow"),
    *[("both.invalid", "", verdict) for verdict in ("allow", "block", "allow")],
    (None, "/", "block"),
    ("invalid", "/", None),
]
EDGE_CASE_URLS = [
    *[None, "", "a.test/a/", "://", "http://test", "http://b.test", "http://test?/"],
    "x://É.invalid/é",
    *[
        "HTTP://A.TEST/A/",
        "http://a.test:80/a/",
        "http://nota.test/a/",
        "http://both.invalid#/",
    ],
    *[
        "http://x.invalid/?to=http://a.test/",
        "http://é.invalid/éa\nb",
        "http://a.test./a/",
    ],
    f"http://{'a.' * 50_000}test/{'a/' * 50_000}",
]


def generate_pages() -> list[tuple]:
    rng = random.Random(6)
    hosts = [
        ".".join([*rng.choices("ab", k=rng.randrange(4)), "test"]) for _ in range(150)
    ]
    urls = [f"https://{host}/{''.join(rng.choices('a/?#', k=3))}" for host in hosts]
    return [*enumerate(EDGE_CASE_URLS + urls), *[(None, "http://b.a.test/a/")] * 2]


def expected_verdict(url: str | None, default: str) -> tuple:
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = host.translate(plain.ASCII_LOWERCASE_TABLE)
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in (
            (h.lower(), p or "", v) for h, p, v in RULES if h and v
        )
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


@pytest.mark.parametrize(
    "options",
    [{}, {"digest": lambda key: xxhash64(key) % 2}, {"max_array_bytes": 0}],
    ids=["probed", "colliding digests", "joined"],
)
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, options):
    monkeypatch.setattr(url_filter, "SEGMENT_BYTES", 70)
    rows = generate_pages()
    pages_df = with_colliding_columns(make_df(spark, rows, PAGE_SCHEMA))

    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES, RULE_SCHEMA), "block", **options
    )

    expected = [(page_id, *expected_verdict(url, "block")) for page_id, url in rows]
    assert_same_rows(
        verdicts_df.select("row.page_id", "host", "path", "rule", "verdict"), expected
    )


def test_preserves_allowed_pages_without_shuffle(spark):
    rows = generate_pages()
    pages_df = with_colliding_columns(make_df(spark, rows, PAGE_SCHEMA))

    allowed_df = drop_blocked(pages_df, make_df(spark, RULES, RULE_SCHEMA))

    expected = [row for row in rows if expected_verdict(row[1], "allow")[-1] == "allow"]
    assert_same_rows(allowed_df, with_colliding_values(expected))
    assert "Exchange" not in get_physical_plan(allowed_df)


def test_handles_empty_pages_or_rules(spark):
    page = (1, "http://a.test/")
    assert drop_blocked(
        make_df(spark, [], PAGE_SCHEMA), make_df(spark, RULES, RULE_SCHEMA)
    ).isEmpty()
    assert_same_rows(
        drop_blocked(
            make_df(spark, [page], PAGE_SCHEMA), make_df(spark, [], RULE_SCHEMA)
        ),
        [page],
    )


@pytest.mark.parametrize(
    "rule", [("a/b", "/", "block"), ("a", "b", "block"), ("a", "/", "deny")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="A rule needs"):
        apply_url_rules(
            make_df(spark, [], PAGE_SCHEMA), make_df(spark, [rule], RULE_SCHEMA)
        )
