"""Themes on comments made up for the test: each is about one of three subjects, with common words mixed in."""

import random

import numpy as np
import pytest

from moodstream.operators.themes import describe_themes, digamma, held_out_quality, learn_themes, mix_themes, theme_shares, word_weights

SUBJECTS = [[f"{name}{i}" for i in "abcdefghij"] for name in ("mining", "wallet", "market")]
COMMON = [f"common{i}" for i in "abcdefghijkl"]


@pytest.fixture(scope="module")
def comments(spark):
    pick = random.Random(9)
    rows = []
    for i in range(1500):
        subject = SUBJECTS[i % 3 if i % 5 else 0]
        rows.append((i, i % 2, subject[0][:6], pick.choices(subject, k=8) + pick.choices(COMMON, k=4)))
    rows += [(1500, None, "none", []), (1501, None, "none", ["unseen"])]
    return spark.createDataFrame(rows, "id long, day int, subject string, words array<string>").repartition(4, "id").sortWithinPartitions("id").cache()


def test_themes_are_readable_stable_and_predict_unseen_comments(comments):
    train, rest = comments.where("id % 10 > 0"), comments.where("id % 10 = 0")
    themes = learn_themes(train, 3)
    terms = describe_themes(themes, 5)
    assert sorted(sorted({w[:6] for w in found}) for found in terms) == [["market"], ["mining"], ["wallet"]]
    assert describe_themes(learn_themes(train, 3), 5) == terms
    by_themes, by_frequency = held_out_quality(themes, rest)
    assert by_themes > by_frequency

    subject = [found[0][:6] for found in terms]
    shares = {(r.subject, subject[r.theme]): r.share for r in theme_shares(themes, comments, ["subject"]).collect()}
    assert all(shares[s, s] > 0.6 for s in subject) and not any(s == "none" for s, _ in shares)
    for s in subject:
        assert abs(sum(shares[s, t] for t in subject) - 1) < 1e-9


def test_texts_taken_together_get_the_themes_they_have_alone():
    pick = np.random.default_rng(4)
    # With priors of one and more, only one mix fits a text best.
    weights, prior = word_weights(pick.gamma(2, 20, (3, 40))), np.array([1.5, 1.2, 1.0])
    sizes = np.append(pick.integers(0, 12, 1500), [200, 0])
    words, uses = pick.integers(0, 40, sizes.sum()), pick.integers(1, 4, sizes.sum()).astype(np.float32)
    mixed, ends = mix_themes(words, uses, sizes, weights, prior), np.cumsum(sizes)
    assert np.allclose(mixed[:, sizes == 0], prior[:, None])
    for i in [*range(0, 1500, 50), 1500]:
        own = slice(ends[i] - sizes[i], ends[i])
        pull, alone = weights[:, words[own]], prior + uses[own].sum() / 3
        for _ in range(3000):
            share = np.exp(digamma(alone))
            alone = prior + share * (pull @ (uses[own] / (share @ pull)))
        assert np.abs(mixed[:, i] - alone).mean() < 0.05
