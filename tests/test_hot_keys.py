"""Results stay exact when one key holds a third of all rows (made-up data, brute-force expectations)."""

import math
import random
import struct

from meridian.operators import climate as C
from meridian.operators import graph as G
from meridian.operators import places as PL


def test_hot_city(spark):
    rng = random.Random(1)
    rows = [("2000-01-01", f"{rng.uniform(-5, 30):.3f}", "Hot", "X") for _ in range(3000)]
    rows += [("2000-01-01", f"{rng.uniform(-5, 30):.3f}", f"C{i % 40}", "X") for i in range(6000)]
    df = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Country string")
    got = {r.City: r.n for r in C.count_above_mean(C.clean_city_readings(df), ["City"]).collect()}
    values = {}
    for _, t, city, _ in rows:
        values.setdefault(city, []).append(as_float32(t))
    want = {}
    for city, vs in values.items():
        mean = sum(vs) / len(vs)
        n = sum(v > mean for v in vs)
        if n:
            want[city] = n
    assert got == want


def as_float32(text):
    """The value of a decimal text as a 32-bit float, widened back to a Python float."""
    return struct.unpack("f", struct.pack("f", float(text)))[0]


def test_hot_coordinate(spark):
    rng = random.Random(2)
    places = [(f"S{i % 7}", f"city{i}", rng.uniform(30, 40), rng.uniform(-100, -90)) for i in range(300)]
    acc = [(f"A{i}", 35.0, -95.0) for i in range(2000)]
    acc += [(f"B{i}", rng.uniform(29, 41), rng.uniform(-101, -89)) for i in range(4000)]
    pdf = spark.createDataFrame(places, "state string, city string, lat double, lng double")
    adf = spark.createDataFrame(acc, "ID string, Start_Lat double, Start_Lng double")
    got = {}
    for r in PL.counts_with_state_totals(PL.locate(adf, pdf)).where("is_total").collect():
        got[r.state] = r.n
    want = {}
    for _, la, ln in acc:
        best = min((math.sqrt((la - p[2]) ** 2 + (ln - p[3]) ** 2), p[0], p[1]) for p in places)
        want[best[1]] = want.get(best[1], 0) + 1
    assert got == want


def test_hub_page(spark):
    rng = random.Random(3)
    edges = [(1, rng.randrange(2, 200)) for _ in range(1500)] + [(rng.randrange(2, 200), 1) for _ in range(1500)]
    edges += [(rng.randrange(2, 200), rng.randrange(2, 200)) for _ in range(3000)]
    vec = {n: [rng.uniform(-1, 1) for _ in range(4)] for n in range(1, 200)}
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame(list(vec.items()), "node bigint, embedding array<double>")
    sim = G.similarity_edges(e, G.usable_vectors(v))
    got = {r.node: r.rank for r in G.rank_step(G.rank_weights(sim, 50), G.rank_nodes(sim, 50), G.initial_ranks(sim),
                                               rounded=False).collect()}
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    total = {}
    for s, d in edges:
        x, y = vec[s], vec[d]
        cos = sum(a * b for a, b in zip(x, y)) / math.sqrt(sum(a * a for a in x) * sum(b * b for b in y))
        total[d] = total.get(d, 0.0) + cos / out[s]
    nodes = {s for s, _ in edges} | {d for _, d in edges}
    want = {n: 0.15 + 0.85 * total.get(n, 0.0) for n in nodes}
    assert got.keys() == want.keys()
    assert all(abs(got[n] - want[n]) < 1e-9 for n in want)
