"""Trip chaining against a plain Python walk over the same legs."""

import random
import re
from datetime import date, timedelta

from skyledger.operators.trips import chain_trips

SCHEMA = "passenger_id bigint, leg string, departure_date date"


def _walk(rows, max_gap=2):
    """Brute force: sort each passenger's legs and cut where the chain breaks."""
    by_passenger = {}
    for p, leg, d in set(rows):
        by_passenger.setdefault(p, []).append((d, leg))
    trips = []
    for p, legs in by_passenger.items():
        legs.sort()
        current = None
        for d, leg in legs:
            if current and current["dest"] == leg[:3] and 0 <= (d - current["end"]).days <= max_gap:
                current.update(end=d, dest=leg[-3:], legs=current["legs"] + 1)
            else:
                current = {"p": p, "start": d, "end": d, "origin": leg[:3], "dest": leg[-3:], "legs": 1}
                trips.append(current)
    return sorted((t["p"], t["start"], t["end"], t["origin"], t["dest"], t["legs"]) for t in trips)


def _run(spark, rows):
    got = chain_trips(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in got.collect())


def test_hand_worked_chains(spark):
    d = date(2023, 3, 1)
    rows = [
        # same day, ordered by leg: BOG-MDE then MDE-CTG chain; PEI-CUZ breaks it
        (1, "BOG-MDE", d), (1, "MDE-CTG", d), (1, "PEI-CUZ", d),
        # continues the last trip of the previous day, exactly two days later
        (1, "CUZ-LIM", d + timedelta(days=2)),
        # same day but out of leg order: LIM-CUZ sorts before MDE-LIM, so no chain
        (4, "MDE-LIM", d), (4, "LIM-CUZ", d),
        # three days later opens a new trip even though the airport matches
        (1, "LIM-BOG", d + timedelta(days=5)),
        # the same leg on another day, and a back-to-back return
        (2, "LAD-LIS", d), (2, "LIS-LAD", d + timedelta(days=1)), (2, "LAD-LIS", d + timedelta(days=30)),
        # one leg alone
        (3, "AAA-BBB", d),
    ]
    assert _run(spark, rows) == _walk(rows)
    assert _run(spark, rows) == [
        (1, d, d, "BOG", "CTG", 2),
        (1, d, d + timedelta(days=2), "PEI", "LIM", 2),
        (1, d + timedelta(days=5), d + timedelta(days=5), "LIM", "BOG", 1),
        (2, d, d + timedelta(days=1), "LAD", "LAD", 2),
        (2, d + timedelta(days=30), d + timedelta(days=30), "LAD", "LIS", 1),
        (3, d, d, "AAA", "BBB", 1),
        (4, d, d, "LIM", "CUZ", 1),
        (4, d, d, "MDE", "LIM", 1),
    ]


def test_random_itineraries_with_one_hot_passenger(spark):
    rng = random.Random(7)
    airports = ["BOG", "MDE", "CTG", "LIM", "LAD", "LIS"]
    start = date(2022, 1, 1)
    rows = []
    for p in range(40):
        # passenger 0 carries about half of all legs
        n = 400 if p == 0 else rng.randint(1, 12)
        for _ in range(n):
            a, b = rng.sample(airports, 2)
            rows.append((p, f"{a}-{b}", start + timedelta(days=rng.randint(0, 90))))
    distinct = sorted(set(rows))
    assert _run(spark, distinct) == _walk(distinct)


def test_no_window_keyed_by_passenger_alone_over_legs(spark):
    rows = [(1, "BOG-MDE", date(2023, 1, 1)), (1, "MDE-CTG", date(2023, 1, 2))]
    plan = chain_trips(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    specs = [re.search(r"\], \[([^\]]*)\], \[([^\]]*)\]$", line) for line in plan.split("\n") if "Window [" in line]
    assert specs and all(specs), plan
    per_passenger = [m for m in specs if re.fullmatch(r"passenger_id#\d+L?", m.group(1))]
    # the per-passenger window orders day summaries, never individual legs
    assert per_passenger
    assert all("leg#" not in m.group(2) for m in per_passenger)
