"""Reply trees against a plain walk, on trees made up for the test."""

import random

from moodstream.operators.forest import place_in_trees


def walk(parents):
    """(root, depth, descendants) of every node that has a root."""
    placed, below = {}, dict.fromkeys(parents, 0)
    for node in parents:
        path = [node]
        while parents.get(path[-1]) in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            placed[node] = (path[-1], len(path))
            for above in path[1:]:
                below[above] += 1
    return {n: (*place, below[n]) for n, place in placed.items()}


def check(spark, parents):
    found = place_in_trees(spark.createDataFrame(list(parents.items()), "id string, parent string")).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: (r.root_id, r.depth, r.descendants) for r in found} == walk(parents)


def test_random_trees_with_circles_and_missing_parents(spark):
    pick = random.Random(4)
    parents = {str(i): str(pick.randrange(max(0, i - 40), i)) if i % 17 else None for i in range(600)}
    parents |= {"a": "b", "b": "c", "c": "a", "under": "a", "below": "under", "self": "self", "lost": "missing"}
    check(spark, parents)


def test_only_roots(spark):
    check(spark, {"a": None, "b": "missing"})
    assert place_in_trees(spark.createDataFrame([], "id string, parent string")).count() == 0


def test_long_chain_takes_few_rounds(spark):
    chain = spark.range(10_000).selectExpr("string(id) id", "if(id = 0, null, string(id - 1)) parent")
    found = {int(r.id): (r.root_id, r.depth, r.descendants) for r in place_in_trees(chain).collect()}
    assert found == {i: ("0", i + 1, 9_999 - i) for i in range(10_000)}
