"""Tests for the graph algorithms, checked against dense linear algebra results."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests.builders import cleaned, make_df, rows, trip
from tests.comparison import clean_trips_by_sql
from tripmill.network.communities import find_communities, zone_communities
from tripmill.network.flow_rank import rank_zones_by_flow, zone_flow_rank
from tripmill.network.paths import find_fastest_paths
from tripmill.operators.joins import BROADCAST_SETTING
from tripmill.schemas import ZONES


def _build_trip_matrix(trips: pd.DataFrame) -> pd.DataFrame:
    zones = np.union1d(trips.pulocationid, trips.dolocationid)
    counts = pd.crosstab(trips.pulocationid, trips.dolocationid)
    return counts.reindex(index=zones, columns=zones, fill_value=0)


def _assert_is_page_rank(result_df, trips):
    matrix = _build_trip_matrix(trips)
    counts, n_zones = matrix.to_numpy(), len(matrix)
    out_degrees = counts.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degrees > 0, counts / np.maximum(out_degrees, 1), 1 / n_zones
    )
    expected = np.linalg.solve(
        np.eye(n_zones) - 0.85 * transition.T, np.full(n_zones, 0.15 / n_zones)
    )
    zones, trips_out, trips_in, scores = map(list, zip(*rows(result_df), strict=True))
    assert zones == list(matrix.index)
    assert (trips_out, trips_in) == (list(counts.sum(axis=1)), list(counts.sum(axis=0)))
    np.testing.assert_allclose(scores, expected, rtol=1e-3)
    assert sum(scores) == pytest.approx(1)


def test_flow_rank_converges_to_exact_page_rank(spark, data_dir):
    _assert_is_page_rank(zone_flow_rank(spark, data_dir), clean_trips_by_sql(data_dir))


@pytest.mark.parametrize(
    "routes",
    [
        [(1, 1)],
        [(1, 2)],
        [(1, 2), (2, 1), (3, 1), (4, 4), (5, 4), (5, 6)],
        [(zone, zone + 1) for zone in range(15)],
        [(0, zone) for zone in range(1, 30)] + [(1, 1)] * 50,
    ],
    ids=["loop", "dead end", "cycle and traps", "chain", "star"],
)
def test_flow_rank_handles_degenerate_graphs(spark, routes):
    raw = [trip(route=route) for route in routes]
    _assert_is_page_rank(rank_zones_by_flow(cleaned(spark, raw)), pd.DataFrame(raw))


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_fastest_paths_have_no_hop_limit(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    ring_trips = [
        trip(route=(zone, (zone + 1) % 19), seconds=100) for zone in range(19)
    ] * 3
    hop_counts = {(a, b): (b - a) % 19 for a, b in permutations(range(19), 2)}
    assert rows(find_fastest_paths(cleaned(spark, ring_trips))) == [
        (a, b, 100 * hops, hops, 100 if hops == 1 else None)
        for (a, b), hops in hop_counts.items()
    ]


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    edge_seconds = {(1, 2): 100, (2, 3): 100, (1, 3): 200, (3, 4): 100, (1, 4): 900}
    raw = [
        trip(route=route, seconds=seconds) for route, seconds in edge_seconds.items()
    ] * 3
    rare_route_trips = [trip(route=(2, 4), seconds=60)] * 2
    paths = rows(find_fastest_paths(cleaned(spark, raw + rare_route_trips)))
    assert {(1, 3, 200, 1, 200), (1, 4, 300, 2, 900), (2, 4, 200, 2, None)} <= set(
        paths
    )


def test_community_modularity_is_locally_optimal_and_meets_borough_baseline(
    spark, data_dir
):
    matrix = _build_trip_matrix(
        clean_trips_by_sql(data_dir).query("pulocationid != dolocationid")
    )
    adjacency = matrix.to_numpy() + matrix.to_numpy().T
    degrees = adjacency.sum(axis=1)
    total_degree = adjacency.sum()
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / total_degree
    ) / total_degree
    assignments = rows(zone_communities(spark, data_dir))
    zones, actual_degrees, labels = map(np.array, zip(*assignments, strict=True))
    assert (list(zones), list(actual_degrees)) == (list(matrix.index), list(degrees))
    assert all(label == zones[labels == label].min() for label in labels)

    lookup = pd.read_parquet(f"{data_dir}/zones.parquet").set_index("zone_id")
    boroughs = pd.get_dummies(lookup.borough.reindex(zones), dummy_na=True).to_numpy(
        float
    )
    membership = pd.get_dummies(labels).to_numpy(float)
    community_modularity = membership.T @ modularity_matrix @ membership
    assert np.trace(community_modularity) >= np.trace(
        boroughs.T @ modularity_matrix @ boroughs
    )
    assert 2 * np.triu(community_modularity, 1).max() <= 1e-4
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinity - (affinity * membership).sum(axis=1, keepdims=True)).max()
        <= 1e-4
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_communities_follow_trip_flows_across_boroughs(spark, setting, broadcast_bytes):
    setting(BROADCAST_SETTING, broadcast_bytes)
    routes = [*permutations(range(4), 2), *permutations(range(4, 8), 2), (3, 4), (9, 9)]
    zones_df = make_df(
        spark, [{"zone_id": n, "borough": "AB"[n % 2]} for n in range(8)], ZONES
    )
    result_df = find_communities(
        cleaned(spark, [trip(route=route) for route in routes]), zones_df
    )
    assert rows(result_df, "zone_id", "community") == [
        (zone, zone // 4 * 4) for zone in range(8)
    ]


@pytest.mark.parametrize("job", [zone_flow_rank, zone_communities])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []
