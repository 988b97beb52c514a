"""Edge-case tests for spatial joins and graph searches."""

import random

import pytest

from tests.brute_force import network as brute_force
from tests.support import Record, assert_rows, collect, group_by_key
from transitloom.operators import components, journeys, proximity
from transitloom.operators.components import connected_components, stop_networks

STOPS_SCHEMA = "agency STRING, stop_id STRING, stop_lat DOUBLE, stop_lon DOUBLE"
STOP_TIMES_SCHEMA = "agency STRING, trip_id STRING, stop_id STRING, stop_sequence INT, arrival_seconds INT, departure_seconds INT"


def make_edge_case_points(rng, count, degrees):
    """Yield random (lat, lon) points near the poles, the antimeridian and (0, 0)."""
    for _ in range(count):
        lat, lon = rng.choice([(90, None), (-90, None), (10, 180), (0, 0)])
        lon = (
            rng.uniform(-180, 180)
            if lon is None
            else (lon + rng.uniform(-degrees, degrees) + 180) % 360 - 180
        )
        yield max(-90.0, min(90.0, lat + rng.uniform(-degrees, degrees))), lon


def stop_rows(points):
    return [
        Record(agency="a", stop_id=str(n), stop_lat=lat, stop_lon=lon)
        for n, (lat, lon) in enumerate(points)
    ]


def test_transfer_pairs_at_edge_case_coordinates(spark, monkeypatch):
    monkeypatch.setattr(proximity, "_SITES_PER_LANE", 7)
    stops = stop_rows(make_edge_case_points(random.Random(4), 400, degrees=0.01))
    pairs_df = proximity.transfer_pairs(
        spark.createDataFrame(list(map(dict, stops)), STOPS_SCHEMA)
    )
    assert_rows(pairs_df, brute_force.find_stop_pairs_within(stops, 400))


@pytest.mark.parametrize("degrees", [0.05, 4])
def test_nearest_station_with_dense_and_sparse_stations(spark, degrees):
    rng = random.Random(5)
    stops = stop_rows([*make_edge_case_points(rng, 400, degrees), (None, None)])
    points = {
        point for point in make_edge_case_points(rng, 80, degrees) if abs(point[0]) < 90
    }
    stations = [
        Record(location_key=f"{lat}", latitude=lat, longitude=lon)
        for lat, lon in points
    ]
    nearest_df = proximity.nearest_stations(
        spark.createDataFrame(list(map(dict, stops)), STOPS_SCHEMA),
        spark.createDataFrame(list(map(dict, stations))),
    )
    assert_rows(nearest_df, brute_force.find_nearest_stations(stops, stations))


def test_stop_networks_match_brute_force_for_clusters_near_walking_distance_limit(
    spark,
):
    rng = random.Random(7)
    clusters = [
        (36 + rng.uniform(0, 0.06), 5 + rng.uniform(0, 0.06)) for _ in range(70)
    ]
    points = [
        (lat + rng.uniform(0, 0.001), lon + rng.uniform(0, 0.001))
        for lat, lon in clusters
        for _ in range(12)
    ]
    # The only stop within walking distance of the last stop lies strictly inside its tile's bounding box.
    points += [
        (0.0002, 0.0002),
        (0.0002, 0.0012),
        (0.0012, 0.0002),
        (0.0012, 0.00125),
        (0.00025, 0.00115),
    ]
    points += [(0.0001, 0.0004), (0.0008, 0.0013), (-0.00232, 0.00372)]
    stops = stop_rows(points)
    networks = {stop.stop_id: {stop.stop_id} for stop in stops}
    for pair in brute_force.find_stop_pairs_within(stops, 400):
        merged = networks[pair.stop_id_a] | networks[pair.stop_id_b]
        networks.update(dict.fromkeys(merged, merged))
    df = stop_networks(
        spark.createDataFrame(list(map(dict, stops)), STOPS_SCHEMA),
        spark.createDataFrame([], STOP_TIMES_SCHEMA),
    )
    assert len(networks[stops[-1].stop_id]) == 8
    assert {row.stop_id: row.root_stop_id for row in collect(df)} == {
        stop_id: min(ids) for stop_id, ids in networks.items()
    }


def test_dense_cluster_is_connected_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(components, "linked_tiles", None)
    stop_exprs = [
        "'a' agency",
        "string(id) stop_id",
        "36 + rand(1) / 100 stop_lat",
        "5 + rand(2) / 100 stop_lon",
    ]
    df = stop_networks(
        spark.range(200_000).selectExpr(*stop_exprs),
        spark.createDataFrame([], STOP_TIMES_SCHEMA),
    )
    assert [
        row.stops for row in collect(df.select("root_stop_id", "stops").distinct())
    ] == [200_000]


def test_connected_components_when_graph_exceeds_block_size(spark):
    rng = random.Random(6)
    chain = [(node, node + 1) for node in range(400)]
    star = [(-1, node) for node in range(1_000, 1_200)]
    edges = (
        chain
        + star
        + [
            (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400))
            for _ in range(260)
        ]
    )
    labels = collect(
        connected_components(
            spark.createDataFrame(edges, ["node", "other"]), block_edges=16
        )
    )
    actual = [
        sorted(row.node for row in rows)
        for rows in group_by_key(labels, "component").values()
    ]
    nodes = {node for edge in edges for node in edge}
    assert sorted(actual) == sorted(
        map(sorted, brute_force.find_connected_components(nodes, edges))
    )


@pytest.mark.parametrize("large", [False, True])
def test_journeys_follow_the_timetable(spark, request, large):
    if large:
        request.getfixturevalue("tiny_tasks")
    trips = {
        "missed": [("hub", 90), ("far", 95)],
        "slow": [("hub", 100), ("mid", 150), ("far", 900)],
        "express": [("mid", 150), ("far", 200)],
        "onward": [("before", 100), ("far", 200), ("end", 300)],
        "backwards clock": [("hub", 500), ("never", 400)],
        "loop": [("hub", 700), ("hub", 800)],
        "lone call": [("hub", 100)],
    }
    rows = [
        ("a", trip, stop, seq, time, time)
        for trip in trips
        for seq, (stop, time) in enumerate(trips[trip])
    ]
    stop_times_df = spark.createDataFrame(rows, STOP_TIMES_SCHEMA)
    arrivals = {
        row.stop_id: row.earliest_seconds
        for row in collect(journeys.earliest_arrivals(stop_times_df, 100))
    }
    assert arrivals == {
        "hub": 100,
        "mid": 150,
        "far": 200,
        "end": 300,
        "before": None,
        "never": None,
    }
    rides = {
        row.stop_id: row.rides for row in collect(journeys.fewest_rides(stop_times_df))
    }
    assert rides == {"hub": 0, "mid": 1, "far": 1, "end": 2, "before": None, "never": 1}
