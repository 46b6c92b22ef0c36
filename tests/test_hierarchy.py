"""Reporting chains against a step-by-step walk in plain Python."""

from hypothesis import given, settings, strategies as st

from starmart.operators.hierarchy import chain_status, reach_pairs


def walk(parents, x):
    seen = [x]
    while True:
        p = parents[seen[-1]]
        if p is None:
            return "ok", seen
        if p not in parents:
            return "broken", seen
        if p in seen:
            return "cycle", seen
        seen.append(p)


def check(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "id bigint, boss bigint")
    got = {r["id"]: (r["status"], r["level"], r["top_id"]) for r in chain_status(nodes, "id", "boss").collect()}
    reach = {}
    for r in reach_pairs(nodes, "id", "boss").collect():
        reach.setdefault(r["id"], set()).add(r["visited"])
    for x in parents:
        status, seen = walk(parents, x)
        want = (status, len(seen) - 1, seen[-1]) if status == "ok" else (status, None, None)
        assert got[x] == want
        assert reach[x] == set(seen)


def test_named_cases(spark):
    check(spark, {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5, 7: 6, 8: 7, 9: 8, 10: 99, 11: 12, 12: 11, 13: 11, 14: 14})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 14)), min_size=1, max_size=12))
def test_random_forests(spark, bosses):
    check(spark, {i: b for i, b in enumerate(bosses)})
