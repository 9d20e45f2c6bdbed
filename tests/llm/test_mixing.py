"""Tests for Pfair source mixing: scheduling windows, deviation from targets, and row selection."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from recordflow.llm import pfair, queries
from recordflow.llm.mixing import (
    Mixture,
    build_budgeted_mixture,
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
    build_temperature_mixture,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    to_multiset,
    create_documents_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_dicts,
    settings,
    collect_tuples,
)


def create_documents_by_source(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return create_documents_df(
        spark, [(n, "text", "en", source, n % 5) for n, source in enumerate(sources)]
    )


def max_mixing_deviation(order, weights):
    """Return the maximum deviation, in blocks, of any source from its target over all prefixes."""
    total_weight = sum(weights.values())
    block_counts = Counter()
    max_deviation = 0
    for num_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        for name, weight in weights.items():
            max_deviation = max(
                max_deviation,
                abs(block_counts[name] - Fraction(weight) * num_slots / total_weight),
            )
    return max_deviation


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
def test_deviation_from_target_is_less_than_one_block(shares):
    slots = earliest_deadline_first(shares)
    order = [
        source
        for _, source in sorted(
            (s, i) for i, source_slots in enumerate(slots) for s in source_slots
        )
    ]
    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(sum(shares))
    )
    assert max_mixing_deviation(order * 2, dict(enumerate(shares))) < 1


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    docs = create_documents_by_source(spark, a=200, b=12, c=40, unweighted=3)
    mixture = Mixture({"a": 0.5, "b": 0.2, "c": 0.3, "unweighted": 0})
    rows = collect_dicts(schedule_sources(docs, mixture, block_size=2))
    assert len(rows) == 255
    assert all(
        r["release"] <= r["slot"] < r["deadline"] for r in rows if r["target_weight"]
    )
    assert {(r["slot"], r["selected"]) for r in rows if not r["target_weight"]} == {
        (None, False)
    }

    # One period is a c a b a c a b a c, so the seventh block of b would be scheduled in slot 33.
    selected_rows = [row for row in rows if row["selected"]]
    selected_rows.sort(key=lambda row: (row["slot"], row["block_offset"]))
    assert [(r["slot"], r["block_offset"]) for r in selected_rows] == [
        divmod(n, 2) for n in range(66)
    ]
    assert "".join(r["source"] for r in selected_rows[::2]) == "acabacabac" * 3 + "aca"

    mixed_df = mix_sources(docs.repartition(5), mixture, block_size=2)
    assert mixed_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_dicts(mixed_df)] == [
        row["doc_id"] for row in selected_rows
    ]


def test_block_size_can_be_measured_in_tokens(spark):
    docs = create_documents_by_source(spark, a=30, b=30)
    scheduled_df = schedule_sources(docs, Mixture({"a": 1, "b": 1}), 10, col("n_chars"))
    running_totals = {"a": 0, "b": 0}
    rows = collect_tuples(scheduled_df, "source", "block", "block_offset", "n_chars")
    for source, block, offset, size in rows:
        assert divmod(running_totals[source], 10) == (block, offset)
        running_totals[source] += max(size, 1)


def test_temperature_mixture_downsamples_dominant_source_and_keeps_small_ones(spark):
    docs = create_documents_by_source(spark, huge=400, b=50, c=30, d=19, tiny=1)
    mixture = build_temperature_mixture(docs)
    # The document-weighted mean source size is 327.5, and sqrt(327.5 * 400) is 362.
    assert mixture.blocks == 462
    source_counts = to_multiset(mix_sources(docs, mixture), "source")
    assert source_counts == {
        ("huge",): 362,
        ("b",): 50,
        ("c",): 30,
        ("d",): 19,
        ("tiny",): 1,
    }


def test_quotas_are_exact_with_thousands_of_sources(spark):
    counts = {str(rank): 12_000 // rank for rank in range(1, 3001)}
    exploded_df = spark.range(1, 3001).selectExpr(
        "id", "explode(sequence(1, 12000 div id)) AS copy"
    )
    docs = exploded_df.selectExpr(
        "id * 100000 + copy AS doc_id", "string(id) AS source"
    )
    weighted_mean = sum(n * n for n in counts.values()) / sum(counts.values())
    quotas = Counter(
        {name: min(n, round((weighted_mean * n) ** 0.5)) for name, n in counts.items()}
    )

    rows = collect_dicts(
        schedule_sources(docs, build_temperature_mixture(docs)).filter("selected")
    )
    selected_counts = Counter(row["source"] for row in rows)
    missing = (quotas - selected_counts).total()
    surplus = (selected_counts - quotas).total()
    total_quota = quotas.total()
    assert (missing, surplus, len(rows)) == (0, 0, total_quota)
    assert sorted(row["slot"] for row in rows) == list(range(total_quota))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert all(
        row["target_weight"] == quotas[row["source"]] / total_quota for row in rows
    )


@given(
    st.lists(st.integers(1, 4) | st.integers(1, 60), max_size=20), st.integers(1, 40)
)
def test_chunked_schedule_matches_single_pass(shares, chunk_size):
    slots, backlog_minima = [[] for _ in shares], {}
    for start in range(0, sum(shares), chunk_size):
        stop = min(start + chunk_size, sum(shares))
        for index, _, slot in pfair.schedule_chunk(shares, start, stop, backlog_minima):
            slots[index].append(slot)
        backlog_minima |= pfair.find_backlog_minima(shares, start, stop)
    assert slots == earliest_deadline_first(shares)


def test_period_over_one_million_slots_matches_single_pass(spark):
    weights = {f"{rank:03}": 200_000 // rank**2 + 1 for rank in range(1, 501)} | {
        "big": 700_001
    }
    slots = dict(zip(weights, earliest_deadline_first(list(weights.values()))))
    docs = create_documents_by_source(
        spark, **{name: min(weight, 50) for name, weight in weights.items()}
    )
    rows = collect_dicts(
        schedule_sources(docs, Mixture(weights, sum(weights.values())))
    )
    assert len(rows) == docs.count() and max(row["slot"] for row in rows) > 1_000_000
    assert all(
        r["selected"] and r["slot"] == slots[r["source"]][r["block"]] for r in rows
    )


def test_edge_case_rows_get_unique_slots(odd_docs):
    mixture = Mixture(
        {"web": 3, "news": 1, "books": 1, None: 1, "absent": 1}, blocks=100
    )
    scheduled_df = schedule_sources(odd_docs, mixture)
    slot_counts = to_multiset(scheduled_df.filter("selected"), "slot")
    assert len(slot_counts) == slot_counts.total() == len(EDGE_CASE_ROWS)
    assert_columns_preserved(scheduled_df, odd_docs, "block", "slot")
    assert to_multiset(mix_sources(odd_docs, mixture)) == to_multiset(odd_docs)


def test_empty_input_returns_empty_mixture(no_docs):
    assert build_temperature_mixture(no_docs) == Mixture({}, 0)
    assert schedule_sources(no_docs, Mixture({"a": 1})).count() == 0


def test_rejects_negative_weights(odd_docs):
    with pytest.raises(ValueError, match="Weights"):
        schedule_sources(odd_docs, Mixture({"a": -1}))


def test_float_weights_match_reference_schedule(spark):
    weights = {"a": Fraction(1, 3), "b": Fraction(1, 7), "c": Fraction(1, 10)}
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    block_counts, expected = Counter(), []
    for slot in range(300):
        released = [
            name for name in shares if block_counts[name] // shares[name] <= slot
        ]
        name = min(
            released,
            key=lambda name: math.ceil((block_counts[name] + 1) / shares[name]),
        )
        expected.append((slot, name, block_counts[name]))
        block_counts[name] += 1

    mixture = Mixture({name: float(weight) for name, weight in weights.items()}, 300)
    with settings(spark, NO_BROADCAST_CONF):
        scheduled_df = schedule_sources(
            create_documents_by_source(spark, a=200, b=200, c=200), mixture
        )
        assert (
            collect_tuples(scheduled_df.filter("selected"), "slot", "source", "block")
            == expected
        )
        assert re.search(
            r"Join \[index#\w+, turn#\w+, _slice#.*LeftOuter",
            get_physical_plan(scheduled_df),
        )


def test_deviation_is_bounded_for_weights_without_short_period(spark):
    weights = {"a": math.pi, "b": math.e, "c": 1e-12}
    rows = collect_dicts(
        mix_sources(
            create_documents_by_source(spark, a=99, b=99, c=1), Mixture(weights, 150)
        )
    )
    assert (
        len(rows) == 150
        and max_mixing_deviation([row["source"] for row in rows], weights) < 1
    )


@pytest.mark.parametrize("tiny, least", [(0, 200_000), (1, 199_996), (5000, 194_000)])
def test_tiny_sources_barely_reduce_large_source_quotas(spark, tiny, least):
    docs = spark.range(-tiny, 200_000).selectExpr(
        "string(if(id < 0, id, id % 2)) AS source"
    )
    quotas = build_temperature_mixture(docs, block_size=4).weights
    assert 4 * (quotas["0"] + quotas["1"]) >= least


def test_budget_is_allocated_by_weight_and_capped_at_source_size(spark):
    docs = create_documents_by_source(spark, a=500, b=500, c=500, small=10, unwanted=50)
    mixture = build_budgeted_mixture(
        docs, {"a": 3, "b": 2, "small": 9, "unwanted": 0}, 610, 1
    )
    assert mixture == Mixture({"a": 300, "b": 200, "c": 100, "small": 10}, 610)
    assert build_budgeted_mixture(docs, {"a": 1, "small": 1}, 10_000).blocks == 510


def test_query_schedules_all_sample_rows(spark, sample_dir, sample_rows):
    rows = collect_dicts(queries.source_schedule(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in sample_rows
    )
    blocks = sorted({(row["slot"], row["source"]) for row in rows if row["selected"]})
    weights = {row["source"]: Fraction(row["target_weight"]) for row in rows}
    assert max_mixing_deviation([source for _, source in blocks], weights) < 1
    configured_weights = {name: queries.MIX_WEIGHTS.get(name, 1) for name in weights}
    for name, count in Counter(source for _, source in blocks).items():
        assert (
            abs(
                count
                - len(blocks)
                * configured_weights[name]
                / sum(configured_weights.values())
            )
            < 1
        )
    assert len(set(configured_weights.values())) == 3
