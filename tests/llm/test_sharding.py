from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from starsift.llm import sharding
from starsift.llm.flow import solve_min_cost_flow
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)


def three(elements):
    return st.lists(elements, min_size=3, max_size=3).map(np.array)


@settings(max_examples=150)
@given(
    three(st.integers(0, 2)), three(st.integers(0, 3)), three(three(st.integers(0, 9)))
)
def test_min_cost_flow_matches_brute_force_optimum(supplies, capacities, costs):
    assume(0 < supplies.sum() <= capacities.sum())
    flow = solve_min_cost_flow(supplies, capacities, costs)
    unit_sources = np.repeat(range(3), supplies)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assignments = product(range(3), repeat=len(unit_sources))
    feasible = (
        sinks
        for sinks in assignments
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[unit_sources, sinks].sum() for sinks in feasible
    )


def test_transfer_plan_moves_only_surplus_at_minimum_cost():
    def transfer_cost(source, target):
        return 1 if source % 2 == target % 2 else 10

    assert sharding.plan_transfers({0: 60, 1: 60}, [1, 1, 1]) == {
        (0, 2): 20,
        (1, 2): 20,
    }
    assert sharding.plan_transfers({0: 60, 1: 60}, [1] * 4, transfer_cost) == {
        (0, 2): 30,
        (1, 3): 30,
    }
    assert sharding.plan_transfers({0: 10, 1: 20, 2: 30}, [0, 1]) == {
        (0, 1): 10,
        (2, 1): 30,
    }
    assert sharding.plan_transfers({0: 10, 1: 30}, [1, 3]) == {}


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    rows = [(n, generate_text(n % 2500, 5 + n % 50)) for n in range(3000)]
    output_dir = tmp_path_factory.mktemp("shards") / "odd name+100%"
    return sharding.write_shards(corpus(spark, rows), str(output_dir), shards=3)


def get_shard_assignments(layout):
    return dict(layout.read().select("document.doc_id", "shard").collect())


def test_scale_out_moves_data_only_to_new_shard_and_reuses_unchanged_files(
    old, tmp_path
):
    new = sharding.reshard(old, str(tmp_path), [1] * 4)
    before = get_shard_assignments(old)
    after = get_shard_assignments(new)
    assert new.read().count() == len(after) == 3000
    assert all(after[n] in (before[n], 3) for n in before)
    assert all(after[n] == after[n + 2500] for n in range(500))
    assert np.ptp(list(new.sizes().values())) < 500
    old_files, new_files = (
        {row.file for row in layout.manifest().collect()} for layout in (old, new)
    )
    assert len(old_files & new_files) >= len(old_files) // 3
    assert new.read(shard=3).count() == list(after.values()).count(3)


def test_scale_in_drains_removed_shards_and_rebalances_by_capacity(old, tmp_path):
    sizes = sharding.reshard(old, str(tmp_path), [0, 3, 0, 1]).sizes()
    assert set(sizes) == {1, 3} and sum(sizes.values()) == sum(old.sizes().values())
    assert sizes[1] / sizes[3] == pytest.approx(3, rel=0.01)


def test_duplicate_group_larger_than_a_shard_is_split(spark, tmp_path):
    rows = [(n, generate_text(n % 2 * n, 20)) for n in range(3000)]
    initial_layout = sharding.write_shards(corpus(spark, rows), f"{tmp_path}/old", 3)
    layout = sharding.reshard(initial_layout, f"{tmp_path}/new", [1] * 8)
    sizes = list(layout.sizes().values())
    assert len(sizes) == 8 and max(sizes) < 1.02 * min(sizes)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_rows_are_stored_once_with_contiguous_slots(spark, tmp_path, rows):
    docs_df = add_colliding_columns(corpus(spark, rows))
    layout = sharding.reshard(
        sharding.write_shards(docs_df, f"{tmp_path}/old", 3), f"{tmp_path}/new", [1, 1]
    )
    stored_rows = sharding.with_slots(layout.read()).collect()
    assert Counter(row.document for row in stored_rows) == Counter(docs_df.collect())
    assert all(
        row.size == len((row.document.text or "").encode()) + 1 for row in stored_rows
    )
    counts = Counter(row.shard for row in stored_rows)
    assert sorted((row.shard, row.slot) for row in stored_rows) == [
        (n, slot) for n in (0, 1) for slot in range(counts[n])
    ]
