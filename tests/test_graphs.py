"""Check co-occurrence counts, connected components and Markov chains against brute force."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tests.chains import win_chances
from tests.support import collect_sorted
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.markov import START, MarkovChain, truncate_paths_at_conversion
from tillhouse.session import settings


def test_cooccurrence_counts_do_not_depend_on_tiling(spark, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, None, rng.randrange(60)]), rng.randrange(25))
        for _ in range(600)
    ]
    items_by_basket = defaultdict(set)
    for basket, item in rows:
        if basket is not None:
            items_by_basket[basket].add(item)
    expected = Counter(
        pair for items in items_by_basket.values() for pair in product(items, items)
    )

    baskets_df = create_small_dataframe(
        spark, [*rows, (0, None)], "basket int, item int"
    )
    counts_df = count_cooccurrences(baskets_df, "basket", "item", tile_size=3)
    assert collect_sorted(counts_df) == collect_sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, batch_rows):
    path_nodes = random.Random(3).sample(range(1_000, 2_000), 150)
    edges = [
        *pairwise(path_nodes),
        *[(500, leaf) for leaf in range(400, 500)],
        *[(-1, -2), (-2, -3), (-3, -1), (-2, -1)],
        *[(9, 9), (8, None)],
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        components_df = connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        )
    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2, -3},
        set(range(400, 501)),
        set(path_nodes),
    ]


def build_markov_chain(
    spark, paths: list[tuple[str, bool]], block_states: int
) -> MarkovChain:
    events = [
        (path_id, position, state, converted and position == len(states) - 1)
        for path_id, (states, converted) in enumerate(paths)
        for position, state in enumerate(states)
    ]
    events_df = create_small_dataframe(
        spark, events, "path int, place int, state string, wins boolean"
    )
    return MarkovChain.from_paths(
        truncate_paths_at_conversion(events_df, ["path"], ["place"]), block_states
    )


# Every conversion passes through w, and none is reachable from x or y. The rare states c to f
# usually end their paths, but also form cycles, both directly and through the frequent a and b.
PATHS = [
    *[
        ("ab" * 20_000, False),
        ("abw", True),
        ("acdw", True),
        ("bcea", False),
        ("dfbaw", True),
    ],
    *[("eefe", False), ("axyx", False), ("y", False)],
    *[(state, False) for state in "abcdef" * 300],
]


@pytest.mark.parametrize("block_states", [100, 3], ids=["one_block", "many_blocks"])
def test_conversion_probabilities_match_reference_solver(spark, block_states):
    actual = dict(
        build_markov_chain(spark, PATHS, block_states).win_chances().collect()
    )
    assert actual == pytest.approx(win_chances(PATHS), rel=1e-6, abs=0)
    assert actual["x"] == actual["y"] == 0


@pytest.fixture
def passes(monkeypatch) -> list:
    """Spy on `MarkovChain._pass`, recording one entry per call across all instances."""
    calls, original_pass = [], MarkovChain._pass
    monkeypatch.setattr(
        MarkovChain, "_pass", lambda *args: calls.append(1) or original_pass(*args)
    )
    return calls


def test_solver_converges_on_long_random_walk_across_blocks(spark, passes):
    rng = random.Random(7)
    crawl_path = [f"page {rng.randrange(3_000)}" for _ in range(60_000)]
    paths = [
        ([*crawl_path, "goal"], True),
        (["home", "goal"], True),
        (["home", "exit"], False),
    ]
    actual = dict(
        build_markov_chain(spark, paths, block_states=1_024).win_chances().collect()
    )
    expected = dict.fromkeys([*crawl_path, "goal"], 1) | {
        START: 2 / 3,
        "home": 1 / 2,
        "exit": 0,
    }
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)
    assert len(passes) <= 60


def test_pass_count_does_not_grow_with_states_required_for_conversion(spark, passes):
    journey = [f"source {i}" for i in range(300)]
    removal_df = build_markov_chain(
        spark, [(journey, True)], block_states=1_024
    ).win_chances_without()
    assert collect_sorted(removal_df) == collect_sorted(
        (state, 1.0, 0.0) for state in journey
    )
    assert len(passes) == 1


def test_solver_converges_in_few_passes_on_long_path_of_rare_states(spark, passes):
    crawl_path = [f"page {i}" for i in range(300)]
    paths = [
        (crawl_path, True),
        (crawl_path[100:200], False),
        (crawl_path[:50], True),
        *[("ab", False)] * 5,
    ]
    actual = dict(
        build_markov_chain(spark, paths, block_states=3).win_chances().collect()
    )
    assert actual == pytest.approx(win_chances(paths), rel=1e-6, abs=0)
    assert len(passes) <= 12


@pytest.mark.parametrize("block_states", [100, 3], ids=["one_block", "many_blocks"])
def test_state_removal_probabilities_match_reference_solver(spark, block_states):
    rows = (
        build_markov_chain(spark, PATHS, block_states).win_chances_without().collect()
    )
    expected = {
        state: win_chances(PATHS, blocked={state})[START] for state in "abcdefwxy"
    }
    assert {row.state: row.without for row in rows} == pytest.approx(
        expected, rel=1e-7, abs=0
    )
    assert rows[0].base == pytest.approx(win_chances(PATHS)[START], rel=1e-9)
    assert expected["w"] == 0
