"""Sums that do not depend on order or splits, against exact fractions."""

import collections
import datetime
import random
from fractions import Fraction


from orrery.operators.exact import exact_means, exact_sums, merge_exact
from orrery.plans import clustering


def test_means_are_the_nearest_doubles(spark):
    rng = random.Random(3)
    # values of every size, negative ones, pairs that cancel, and the smallest and largest doubles
    values = [rng.uniform(-1, 1) * 2.0 ** rng.randrange(-1060, 1000) for _ in range(400)] + [0.1] * 30 + [1e16, 1.0, -1e16, 5e-324, -0.0]
    rows = [("few", v, 0.1 * i) for i, v in enumerate(values[-35:])] + [("all", v, -v) for v in values] + [("all", None, 1e300), ("none", None, 1.0)]
    table = spark.createDataFrame(rows, "kind string, a double, b double")
    expected = collections.defaultdict(list)
    for kind, a, b in rows:
        if a is not None:
            expected[kind, "a"].append(Fraction(a))
        expected[kind, "b"].append(Fraction(b))
    expected = {key: (float(sum(own) / len(own)), len(own)) for key, own in expected.items()}
    for parts in (1, 7):
        sums = exact_sums(table.repartition(parts), ["kind"], ["a", "b"])
        assert {(r.kind, r.name): (r.mean, r.n) for r in exact_means(sums, ["kind"]).collect()} == expected
    halves = [exact_sums(table.where(half), ["kind"], ["a", "b"]) for half in ("coalesce(a, 0) > 0.01", "coalesce(a, 0) <= 0.01")]
    merged = exact_means(merge_exact(halves[0].unionByName(halves[1]), ["kind"]), ["kind"])
    assert {(r.kind, r.name): (r.mean, r.n) for r in merged.collect()} == expected


def test_rolling_cluster_means(spark, small):
    assigned = clustering.assigned_by_day(spark, small, "grid_100").collect()
    days = {row.day for row in assigned}
    windows = collections.defaultdict(lambda: [0, Fraction(0), Fraction(0)])
    for row in assigned:
        for ahead in range(7):
            day = row.day + datetime.timedelta(ahead)
            if day in days:
                window = windows[day, row.cid]
                window[0] += 1
                window[1] += Fraction(row.x)
                window[2] += Fraction(row.y)
    found = {(r.day, r.cid): (r.n, r.mean_x, r.mean_y) for r in clustering.rolling_cluster_means(spark, small).collect()}
    assert found == {key: (n, float(x / n), float(y / n)) for key, (n, x, y) in windows.items()}
