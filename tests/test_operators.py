"""Compare operators with brute-force results on small inputs that cover their edge cases."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from cartledger.operators import joins
from cartledger.operators.components import connected_components
from cartledger.operators.joins import asof_join, lookup, salted_join, bloom_prefilter
from cartledger.operators.quantiles import quantile_rank, values_at_ranks
from cartledger.operators.ranking import with_previous_row, with_running_total
from cartledger.operators.similarity import similar_texts
from cartledger.quality.queries import duplicate_listings
from cartledger.schemas import build_schema
from tests.support import assert_same_rows, make_df, run_sql

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def inject_typo(rng: random.Random, text: str) -> str:
    pos = rng.randint(0, len(text))
    return text[:pos] + rng.choice(["", "x"]) + text[pos + rng.randint(0, 1) :]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, how):
    df = make_df(
        spark,
        [(1, "a"), (2, "a"), (3, None), (4, "b")],
        build_schema(n="long", k="string"),
    )
    lookup_df = make_df(
        spark,
        [("a", "x"), (None, "y"), ("c", "z")],
        build_schema(k="string", v="string"),
    )
    assert_same_rows(lookup(df, lookup_df, "k", how), df.join(lookup_df, "k", how))


def test_salted_join_matches_standard_join(spark):
    keys = ["hot"] * 20 + ["rare", None]
    left_df = make_df(
        spark, enumerate([*keys, "alone"]), build_schema(one="long", key="string")
    )
    right_df = make_df(
        spark, [*enumerate(keys), (0, "hot")], build_schema(other="long", key="string")
    )
    assert_same_rows(
        salted_join(left_df, right_df, "key", rows_per_salt=3),
        left_df.join(right_df, "key"),
    )


def test_asof_join_finds_latest_event_across_days(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=8 * step) for step in range(30)
    ]
    events = [
        (key, ts, f"{key} {ts}") for key in "ab" for ts in rng.sample(timestamps[2:], 7)
    ]
    probes = [(key, ts) for key in "abc" for ts in timestamps]
    probe_schema = build_schema(key="string", at="timestamp_ntz")

    result_df = asof_join(
        make_df(spark, probes * 2, probe_schema),
        make_df(spark, events, build_schema(probe_schema, value="string")),
        ["key"],
        "at",
        "value",
    )

    def get_latest_value(key, ts):
        return max(
            (value for k, event_ts, value in events if k == key and event_ts <= ts),
            default=None,
        )

    assert_same_rows(
        result_df, [(key, ts, get_latest_value(key, ts)) for key, ts in probes]
    )


@few_examples
@given(
    st.lists(st.integers(-3, 3) | st.integers(10_000, 10_200), min_size=1, max_size=80)
)
def test_quantiles_are_exact(spark, values):
    rows = [("g", value, weight) for value, weight in Counter(values).items()]
    histogram_df = make_df(
        spark, rows, build_schema(key="string", value="long", weight="long")
    )
    ranks = {f"seventh_{k}": quantile_rank(k, 7) for k in range(1, 8)}

    expected = [sorted(values)[math.ceil(len(values) * k / 7) - 1] for k in range(1, 8)]
    assert values_at_ranks(histogram_df, ["key"], ranks).collect() == [
        ("g", len(values), *expected)
    ]


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sorted(
        ((n, n * 7 % 23) for n in range(200)), key=lambda row: (-row[1], row[0])
    )
    totals = list(accumulate(value for _, value in rows))

    values_df = make_df(spark, sorted(rows), build_schema(id="long", value="long"))
    ranked_df = with_running_total(values_df, [desc("value"), "id"], "value")

    expected = [(*row, i + 1, totals[i], totals[-1]) for i, row in enumerate(rows)]
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize("crowded_group", [1000, 20, 0])
def test_previous_row_is_correct_across_skew_thresholds(
    spark, configure, crowded_group
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {"a": 1, "b": 90, "c": 30, None: 3}
    rows = [(key, n) for key, size in group_sizes.items() for n in range(size)]

    result_df = with_previous_row(
        make_df(spark, rows[::-1], build_schema(key="string", n="long")),
        ["n"],
        ["key"],
        crowded_group,
    )

    expected = [(key, n, n - 1 if n else None) for key, n in rows]
    assert_same_rows(result_df.select("key", "n", "previous.n"), expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, n) for n in range(1001, 1050)]
    edges_df = make_df(
        spark, [*chain, *star, (2001, 2000)], build_schema(one="long", other="long")
    )

    components = connected_components(edges_df).groupBy("component")
    stats_df = components.agg(F.min("node"), F.max("node"), count("*")).drop(
        "component"
    )

    assert_same_rows(stats_df, [(0, 400, 401), (1000, 1049, 50), (2000, 2001, 2)])


@pytest.mark.parametrize(
    ("max_edits", "crowded_segment"), [(2, 10_000), (2, 4), (2, 0), (1, 4)]
)
def test_similar_texts_finds_all_pairs_across_skew_thresholds(
    spark, max_edits, crowded_segment
):
    rng = random.Random(1)
    texts = {"".join(rng.choices("ab😀", k=rng.randint(1, 9))) for _ in range(250)}
    texts |= {
        inject_typo(rng, inject_typo(rng, f"Spare part {n % 12} for mixers"))
        for n in range(80)
    }
    texts_df = make_df(spark, [(text,) for text in texts], build_schema(text="string"))

    matches = similar_texts(texts_df, max_edits, crowded_segment).collect()

    pairs = [(*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)]
    expected = [pair for pair in pairs if pair[-1] <= max_edits]
    assert_same_rows([(*sorted(row[:2]), row.distance) for row in matches], expected)


def test_duplicate_listings_match_pairwise_comparison(spark, data_dir):
    products = run_sql(
        data_dir,
        """SELECT product_id, first(product_name ORDER BY load_date DESC, product_name)
        FROM raw_catalog WHERE product_id IS NOT NULL AND product_name IS NOT NULL
        GROUP BY 1 ORDER BY 1""",
    )
    tokens = {
        product: name.encode().lower().decode().split(" ") for product, name in products
    }
    names = {
        product: " ".join(filter(None, parts)) for product, parts in tokens.items()
    }
    pairs = [
        (a, b, edit_distance(names[a], names[b]))
        for a, b in combinations(filter(names.get, names), 2)
        if len(set(names[a]) - set(names[b])) <= 2
    ]
    assert_same_rows(
        duplicate_listings(spark, data_dir), [p for p in pairs if p[-1] <= 2]
    )


@pytest.mark.parametrize(("words", "most"), [(1, 10_000), (1024, 250)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "nullif(id, 0) AS key")

    candidate_ids = [
        row.id
        for row in bloom_prefilter(df, df.filter("id % 50 = 0"), ["key"]).collect()
    ]

    assert sorted(n for n in candidate_ids if n % 50 == 0) == list(range(0, 10_000, 50))
    assert len(candidate_ids) <= most
