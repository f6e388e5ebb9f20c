import pytest

from moodstream.operators.sentiment import score_text

# Texts made up for the test, and the scores the rules give them with a two-word lexicon.
CASES = [
    ("your_sentence", (0.0, 1.0, 0.0, 0.0)),
    ("price is good", (0.0, 0.4, 0.6, 0.4588)),
    ("price is GOOD", (0.0, 0.349, 0.651, 0.5766)),
    ("price is very good", (0.0, 0.477, 0.523, 0.5095)),
    ("price is not good", (0.453, 0.547, 0.0, -0.357)),
    ("price is good!", (0.0, 0.378, 0.622, 0.5093)),
    ("good but bad", (0.613, 0.129, 0.258, -0.5789)),
    ("", (0.0, 0.0, 0.0, 0.0)),
    (None, (0.0, 0.0, 0.0, 0.0)),
]


@pytest.fixture(scope="module")
def scored(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.5), (":)", 2.0)], "token string, valence double")
    mods = spark.createDataFrame([("very", "increment", 0.293), ("not", "negator", -0.74), ("but", "contrast", 1.5),
                                  ("BUT", "contrast", 1.5)], "word string, kind string, weight double")
    texts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)] + [(100, "so :) today"), (101, "good ??")],
                                  "k int, text string")
    return {r.k: (r.neg, r.neu, r.pos, r.compound) for r in score_text(texts, "text", ["k"], lexicon, mods).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_cases(scored, i):
    assert scored[i] == CASES[i][1]


def test_emoticon_kept_and_questions_add_emphasis(scored):
    assert scored[100][2] > 0 and scored[100][3] > 0
    # 'good ??': s = 2 + 2 * 0.18
    assert scored[101][3] == round(2.36 / (2.36 ** 2 + 15) ** 0.5, 4)


def test_score_agreement_covers_every_valid_message(spark, sf001):
    from moodstream.plans.sentiment import score_agreement
    from tests import brute
    rows = {r.topic: r for r in score_agreement(spark, sf001).collect()}
    for topic in ("comments.scored", "tweets.scored"):
        assert rows[topic].messages == len(brute.valid(sf001, "scored_messages", topic))
        assert 0 <= rows[topic].neg_mae <= 1 and 0 <= rows[topic].compound_mae <= 2
        assert 0 <= rows[topic].sign_agreement <= 1
