"""Test trip chains against a reference implementation of maximum bipartite matching."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.compare import run_sql
from tests.made_up import MONDAY, write_tables
from tripstar.graph.queries import cab_trip_chains

TRIPS_SQL = """
SELECT trip_id, vendor_id, pickup_datetime AS begins, dropoff_datetime AS ends,
       pickup_location_id AS origin, dropoff_location_id AS destination
FROM $joined_facts
WHERE begins < ends AND vendor_id + origin + destination IS NOT NULL
"""


def may_follow(prev_trip, next_trip):
    join_keys = [
        (prev_trip["vendor_id"], prev_trip["destination"]),
        (next_trip["vendor_id"], next_trip["origin"]),
    ]
    idle_time = next_trip["begins"] - prev_trip["ends"]
    return join_keys[0] == join_keys[1] and timedelta(0) < idle_time <= timedelta(
        minutes=30
    )


def max_matching_size(trips):
    """Compute the size of a maximum bipartite matching using augmenting paths."""
    trips_by_vendor_origin = defaultdict(list)
    predecessors = {}
    for trip in trips:
        trips_by_vendor_origin[trip["vendor_id"], trip["origin"]].append(trip)

    def augment(trip, visited):
        for next_trip in trips_by_vendor_origin[trip["vendor_id"], trip["destination"]]:
            if (next_id := next_trip["trip_id"]) not in visited and may_follow(
                trip, next_trip
            ):
                visited.add(next_id)
                if next_id not in predecessors or augment(
                    predecessors[next_id], visited
                ):
                    predecessors[next_id] = trip
                    return True
        return False

    return sum(augment(trip, set()) for trip in trips)


@pytest.fixture
def crowded_folder(tmp_path, as_if_large):
    """Write many trips between two locations on a five-minute grid, so cabs queue and timestamps tie."""
    rng = random.Random(0)
    facts = [
        {
            "vendor_id": rng.choice([1, 1, 1, 2, None]),
            "pickup_datetime_id": (pickup_datetime_id := rng.randint(1, 150)),
            "dropoff_datetime_id": pickup_datetime_id + rng.randint(0, 4),
            "pickup_location_sk": rng.randint(1, 3),
            "dropoff_location_sk": rng.randint(1, 3),
        }
        for _ in range(700)
    ]
    datetime_rows = [
        {"full_datetime": MONDAY + timedelta(minutes=5 * step)} for step in range(152)
    ]
    location_rows = [{"location_id": location_id} for location_id in (7, 7, 8)]
    return write_tables(
        tmp_path,
        trips_fact=facts,
        datetime_dim=datetime_rows,
        location_dim=location_rows,
    )


@pytest.mark.parametrize("folder", ["small", "crowded", "empty"], indirect=True)
def test_chains_form_a_valid_minimum_path_cover(spark, folder):
    trips = {trip["trip_id"]: trip for trip in run_sql(folder, TRIPS_SQL).to_pylist()}
    rows = cab_trip_chains(spark, folder).collect()
    chains = defaultdict(list)
    assert sorted(row.trip_id for row in rows) == sorted(trips)
    for row in sorted(rows, key=lambda row: row.chain_position):
        chains[row.chain_id].append(row)

    for chain_id, chain in chains.items():
        assert [row.chain_position for row in chain] == list(range(1, len(chain) + 1))
        assert (chain[0].trip_id, chain[0].idle_seconds) == (chain_id, None)
        for prev_row, next_row in pairwise(chain):
            prev_trip = trips[prev_row.trip_id]
            next_trip = trips[next_row.trip_id]
            assert may_follow(prev_trip, next_trip)
            assert (
                next_row.idle_seconds
                == (next_trip["begins"] - prev_trip["ends"]).total_seconds()
            )
    assert len(chains) == len(trips) - max_matching_size(trips.values())
    chain_counts_by_vendor = Counter(chain[0].vendor_id for chain in chains.values())
    assert all(
        row.vendor_chains == chain_counts_by_vendor[row.vendor_id] for row in rows
    )
