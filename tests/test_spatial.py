"""Test grid-based spatial searches against brute-force pairwise distances."""

import random
from collections import Counter

import pytest

from tests.support import (
    QUERIES,
    run_sql_definition_as_pandas,
    great_circle_km,
    recorded_plans,
    collect_row_counts,
)
from weathermart.operators.matching import match_greedily
from weathermart.operators.sites import cluster_into_sites
from weathermart.operators.spatial import Points, find_candidate_pairs, find_k_nearest

Location = tuple[str, float, float]


def scattered(seed: int, prefix: str, count: int) -> list[Location]:
    """Generate random locations: city-wide, country-wide, antimeridian, polar and global."""
    rng = random.Random(seed)
    regions = [(51.5, 0, 0.02), (54, -3, 4), (-17, 180, 0.5), (89, 0, 1), (0, 0, 89)]
    locations = []
    for i in range(count):
        lat, lon, spread = rng.choice(regions)
        lon = (lon + 2 * rng.uniform(-spread, spread) + 180) % 360 - 180
        lat += rng.uniform(-spread, spread)
        locations.append((f"{prefix}{i % (count - 5)}", lat, lon))
    return locations


def points(spark, locations: list[Location], prefix: str) -> Points:
    columns = [f"{prefix}_id", f"{prefix}_lat", f"{prefix}_lon"]
    return Points(spark.createDataFrame(locations, columns), *columns)


def compute_pairwise_distances(
    left: list[Location], right: list[Location]
) -> list[tuple[float, str, str]]:
    """Return the minimum distance for each pair of IDs, in ascending order."""
    min_distances = {}
    for left_id, *left_coords in left:
        for right_id, *right_coords in right:
            km = great_circle_km(*left_coords, *right_coords)
            min_distances[left_id, right_id] = min(
                km, min_distances.get((left_id, right_id), km)
            )
    return sorted((km, *pair) for pair, km in min_distances.items())


@pytest.mark.parametrize("k", [1, 4])
@pytest.mark.parametrize("count", [100, 900])
def test_k_nearest_matches_brute_force_globally(spark, k, count):
    colocated = [(f"crowd{n}", 51.5, 0.0) for n in range(100)]
    probes = scattered(1, "p", 150)
    targets = scattered(2, "t", count) + colocated + colocated[:3]
    expected, ranks = {}, Counter()
    for km, probe, target in compute_pairwise_distances(probes, targets):
        ranks[probe] += 1
        if ranks[probe] <= k:
            expected[probe, target, ranks[probe]] = km

    actual = find_k_nearest(
        points(spark, probes, "a"), points(spark, targets, "b"), k, "rank"
    ).collect()
    assert {(r.a_id, r.b_id, r.rank): r.distance_km for r in actual} == pytest.approx(
        expected
    )


def test_k_nearest_has_no_distance_limit_and_allows_fewer_than_k_targets(spark):
    probes = [("p", 52.0, 0.0)]
    targets = [("antipode", -52.0, 180.0), ("south", -90.0, 0.0)]
    actual = find_k_nearest(
        points(spark, probes, "a"), points(spark, targets, "b"), 5, "rank"
    )
    assert collect_row_counts(actual.select("b_id", "rank")) == Counter(
        [("south", 1), ("antipode", 2)]
    )


def test_candidate_count_depends_on_density_not_table_size(spark):
    probes = points(spark, scattered(3, "p", 300), "a")
    assert (
        find_candidate_pairs(
            probes, points(spark, scattered(4, "t", 5000), "b")
        ).count()
        < 300 * 20
    )


@pytest.mark.parametrize("k", [1, 3])
def test_search_prunes_most_pairs_between_distant_clusters(spark, k):
    rng = random.Random(8)
    probes, targets = (
        [(f"{prefix}{n}", lat + rng.random(), lon + rng.random()) for n in range(400)]
        for prefix, lat, lon in (("p", 51, 0), ("t", 35, 40))
    )
    point_sets = points(spark, probes, "a"), points(spark, targets, "b")
    assert find_candidate_pairs(*point_sets, k).count() < 400 * 400 / 20

    expected, ranks = set(), Counter()
    for _, probe, target in compute_pairwise_distances(probes, targets):
        ranks[probe] += 1
        expected |= {(probe, target)} if ranks[probe] <= k else set()
    assert (
        set(collect_row_counts(find_k_nearest(*point_sets, k).select("a_id", "b_id")))
        == expected
    )


def test_candidate_pairs_are_valid_and_include_every_nearest_city(spark, awkward_dir):
    columns = ["station_id", "city_clean", "distance_km"]
    rows = QUERIES["join_candidate_pairs"](spark, awkward_dir).select(columns).collect()
    candidates = {(station, city, round(km, 6)) for station, city, km in rows}
    nearest_pairs, all_pairs = (
        {(station, city, round(km, 6)) for station, city, km in pdf[columns].values}
        for pdf in (
            run_sql_definition_as_pandas(awkward_dir, "station_nearest_city"),
            run_sql_definition_as_pandas(awkward_dir, "station_town_distances"),
        )
    )
    assert nearest_pairs <= candidates < all_pairs
    assert {city for station, city, _ in candidates if station == "UK000000005"} == {
        "tie",
        "twin",
    }


def test_greedy_matching_resolves_chained_conflicts_in_few_iterations(spark):
    # Spacing increases with latitude, so each city's nearest station matches the previous city.
    latitudes = [n / 100 + n * n / 1e5 for n in range(400)]
    left = [(f"c{n:03}", lat, 0.0) for n, lat in enumerate(latitudes[::2])]
    right = [(f"s{n:03}", lat, 0.0) for n, lat in enumerate(latitudes[1::2])]
    with recorded_plans() as write_plans:
        matched = match_greedily(points(spark, left, "a"), points(spark, right, "b"))
    expected = [(f"c{n:03}", f"s{n:03}") for n in range(200)]
    assert collect_row_counts(matched.select("a_id", "b_id")) == Counter(expected)
    assert len(write_plans) < 25


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (scattered(5, "c", 20), scattered(6, "s", 40)),
        (
            [(f"c{n}", 50.0 + n / 8, 0.0) for n in range(6)],
            [(f"s{n}", 49.0, 0.0) for n in range(4)],
        ),
    ],
    ids=["scattered", "all want the same spot"],
)
@pytest.mark.parametrize("shortlist", [2, 16])
def test_greedy_matching_equals_sequential_reference(spark, left, right, shortlist):
    expected = {}
    for _, left_id, right_id in compute_pairwise_distances(left, right):
        if left_id not in expected and right_id not in expected.values():
            expected[left_id] = right_id
    matched = match_greedily(
        points(spark, left, "a"), points(spark, right, "b"), shortlist
    )
    assert collect_row_counts(matched.select("a_id", "b_id")) == Counter(
        expected.items()
    )


def test_sites_match_brute_force_connected_components(spark):
    rng = random.Random(7)
    locations = [
        (
            f"s{n % 140:03}",
            lat + rng.uniform(0, 0.05),
            (lon + rng.uniform(0, 0.05)) % 360,
        )
        for n, (lat, lon) in enumerate([(0.0, 179.98), (60.0, 0.0)] * 75)
    ] + [(f"crowd{n}", 10.0, 10.0) for n in range(200)]
    site_by_id = {point_id: point_id for point_id, _, _ in locations}
    for km, left_id, right_id in compute_pairwise_distances(locations, locations):
        if km <= 0.5 and site_by_id[left_id] != site_by_id[right_id]:
            new_root, old_root = sorted((site_by_id[left_id], site_by_id[right_id]))
            site_by_id = {
                point_id: new_root if root == old_root else root
                for point_id, root in site_by_id.items()
            }
    assert 10 < len(set(site_by_id.values())) < 130

    actual = cluster_into_sites(points(spark, locations, "a"), 0.5, "site")
    assert collect_row_counts(actual) == Counter(site_by_id.items())


def test_dense_clusters_merge_only_if_closest_pair_is_within_threshold(spark):
    rng = random.Random(9)
    degrees_per_km = 1 / great_circle_km(0, 0, 1, 0)

    def make_cluster(
        prefix: str, lon: float, edge_km: float, direction: int
    ) -> list[Location]:
        offsets = [0, *(direction * rng.uniform(0.002, 0.1) for _ in range(1000))]
        return [
            (f"{prefix}{n}", (edge_km + km) * degrees_per_km, lon)
            for n, km in enumerate(offsets)
        ]

    connected = make_cluster("a", 0.0, 0, -1) + make_cluster("b", 0.0, 0.4995, 1)
    disconnected = make_cluster("c", 9.0, 0, -1) + make_cluster("d", 9.0, 0.5005, 1)
    actual = cluster_into_sites(
        points(spark, connected + disconnected, "a"), 0.5, "site"
    )
    assert collect_row_counts(actual.select("site")) == {
        ("a0",): 2002,
        ("c0",): 1001,
        ("d0",): 1001,
    }
