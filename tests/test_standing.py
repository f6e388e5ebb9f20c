"""Influence of archive authors against a plain version that is repeated until nothing changes."""

import re
from collections import Counter

import pytest

from moodstream.operators.standing import standing
from moodstream.plans import archive
from tests import brute


def plain_standing(people, votes):
    """Shares of {name} from {(voter, name): votes}."""
    cast, n = Counter(), len(people)
    for (voter, _), count in votes.items():
        cast[voter] += count
    now = dict.fromkeys(people, 1 / n)
    while True:
        idle = sum(s for p, s in now.items() if not cast[p])
        new = dict.fromkeys(people, 0.15 / n + 0.85 * idle / n)
        for (voter, name), count in votes.items():
            new[name] += 0.85 * now[voter] * count / cast[voter]
        if sum(abs(new[p] - now[p]) for p in people) < 1e-14:
            return new
        now = new


def test_influential_commenters(spark, any_root):
    current = {}
    for r in brute.rows(any_root, "comment_archive"):
        crawled = int(r["retrieved_on"]) if re.fullmatch(r"[+-]?[0-9]+", r["retrieved_on"] or "") else float("-inf")
        rank = (crawled, r["source_file"], r["line_no"])
        if r["id"] not in current or rank > current[r["id"]][0]:
            current[r["id"]] = (rank, r["author"], r["parent_id"] or "")
    current = {i: (author, parent) for i, (_, author, parent) in current.items() if author not in (None, "[deleted]")}
    comments, votes = Counter(a for a, _ in current.values()), Counter()
    for author, parent in current.values():
        to = current.get(parent[3:], (author,))[0] if parent.startswith("t1_") else author
        if to != author:
            votes[author, to] += 1
    received = Counter()
    for (_, name), count in votes.items():
        received[name] += count
    influence = plain_standing(set(comments), votes)
    found = {r.author: r for r in archive.influential_commenters(spark, any_root).collect()}
    assert {a: (r.comments, r.votes) for a, r in found.items()} == {a: (n, received[a]) for a, n in comments.items()}
    assert {a: r.influence for a, r in found.items()} == pytest.approx(influence, rel=1e-8)
    assert votes


def test_circles_and_people_without_votes(spark):
    # Names made up for the test: a and b vote only for each other, c has all of d's votes, e takes no part.
    votes = {("a", "b"): 3, ("b", "a"): 1, ("d", "c"): 2, ("c", "a"): 1, ("c", "d"): 4}
    people = spark.createDataFrame([(p,) for p in "abcde"], "name string")
    cast = spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "voter string, name string, votes long")
    found = {r.name: r.standing for r in standing(people, cast).collect()}
    assert found == pytest.approx(plain_standing("abcde", votes), rel=1e-8)
    assert sum(found.values()) == pytest.approx(1)
    assert standing(people.limit(0), cast.limit(0)).count() == 0
