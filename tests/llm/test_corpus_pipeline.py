"""The stages of the corpus job on small tables made up for the tests."""

import random

import pytest

import corpus_pipeline as P

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], COLUMNS)


def test_a_cut_keeps_whole_characters_and_those_of_the_text(spark):
    passage, odd = " ".join(prose(1, 12)), "� kept \0 \0N \0F é"
    docs = documents(spark, {1: "ü" + passage + "é", 2: f"{odd} ö{passage}è end", 3: odd, 4: None})
    found = {r.doc_id: r for r in P.cut_repeated_passages(spark, docs, "").collect()}
    # ü and ö, é and è begin or end alike in UTF-8, so a cut may leave half a character.
    assert found[2].text.startswith(f"{odd} ") and found[2].text.endswith(" end") and "�" not in found[2].text[1:]
    assert found[2].n_chars == len(found[2].text) < 40
    assert (found[1].text, found[3].text, found[4].text) == ("ü" + passage + "é", odd, None)


def test_one_of_near_duplicates_stays(spark):
    words = prose(2, 200)
    near = [*words[:90], "changed", *words[91:]]
    docs = documents(spark, {5: " ".join(near), 3: " ".join(words), 9: " ".join(words), 4: " ".join(prose(3, 200)), 7: None, 8: ""})
    assert {r.doc_id for r in P.keep_one_of_near_duplicates(spark, docs.union(docs.where("doc_id = 4")), "").collect()} == {3, 4, 7, 8}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: " ".join(prose(10 + i, 60) + (["you are an idiot and a moron"] * 3 if i % 4 == 0 else ["have a nice day"])) + "." for i in range(80)}
    texts[81] = " ".join(prose(500, 30) + prose(501, 40))
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("item", " ".join(prose(500, 30)))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_contaminated_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {r.doc_id for r in P.drop_contaminated(spark, docs, folder).collect()} == set(range(80))


def test_all_stages_in_turn(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = P.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i in range(82) if i % 4}
    assert {r.doc_id for r in P.run(spark, folder).select("doc_id").distinct().collect()} == {i for i in range(80) if i % 4}
