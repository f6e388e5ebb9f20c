"""Each operator against a plain version, on small made-up rows that include odd ones."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodstream.llm import (
    chat_formatting,
    decontamination,
    near_duplicates,
    nearest_vectors,
    packing,
    repeated_passages,
    token_counts,
    toxicity,
    url_filters,
)
from moodstream.llm.bytespans import ALPHANUMERIC, prefix_sums, span_hash, text_blocks, word_spans
from moodstream.llm.rows import stored
from moodstream.llm.subwords import tokenizer_file

DOCUMENTS = "doc_id long, text string, bucket string, score string"


def words(seed, n):
    pick = random.Random(seed)
    return [pick.choice("ab") + "".join(pick.choices("lmnoprst", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Null, empty, short, long, accented, equal and nearly equal texts, a repeated row, and a shared passage."""
    base, passage = words(1, 200), words(2, 40)
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", "one two", " ".join(base), " ".join(base), " ".join(near), "é ü " * 30, " ".join(words(3, 50) + passage + words(4, 50)), " ".join(passage + words(5, 700)), "One  TWO", " ".join(words(6, 9000))]
    out = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


def test_repeated_passages(spark, documents, rows):
    seen = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            seen[data[at : at + 50]] = min(i, seen.get(data[at : at + 50], i))
    expected = []
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = {at + k for at in range(len(data) - 49) if seen[data[at : at + 50]] < i for k in range(50)}
        expected.append((i, len(data), len(gone), bytes(b for k, b in enumerate(data) if k not in gone)))
    found = repeated_passages.remove_repeated_passages(documents).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)
    assert {r.bucket for r in found} == {"x"}
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_repeated_passages_in_copies_and_runs(spark):
    text, changed = " ".join(words(11, 120)), " ".join(words(11, 60) + ["other"] + words(12, 60))
    rows = [(i, text if i % 3 else changed if i % 2 else f"{i} {text}") for i in range(400)] + [(400, "=" * 30_000), (401, "=" * 70), (402, "x" + "=" * 49)]
    first = {}
    for i, t in rows:
        for at in range(len(t) - 49):
            first.setdefault(t[at : at + 50], i)
    expected = {}
    for i, t in rows:
        kept = bytearray(b"\1" * len(t))
        for at in range(len(t) - 49):
            if first[t[at : at + 50]] < i:
                kept[at : at + 50] = bytes(50)
        expected[i] = "".join(c for c, k in zip(t, kept) if k)
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == expected


def test_deep_shallow_sort_orders_strings():
    strings = np.random.default_rng(1).integers(0, 2, (500, 30)).astype(np.uint8)
    strings[:, :20] = 0
    order, kind = repeated_passages.deep_shallow_sort(strings)
    found = [bytes(strings[i]) for i in order]
    assert found == sorted(found)
    assert [a == b for a, b in zip(found, found[1:])] == (np.diff(kind) == 0).tolist()


def test_near_duplicates(spark, documents, rows):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: min([i, *(j for j in sets if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]))]) for i in sets}
    found = near_duplicates.near_duplicate_components(documents).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted((i, len(sets[i]), root[i]) for i, *_ in rows)
    assert near_duplicates.near_duplicate_components(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_near_copies_without_an_id(spark):
    base = words(31, 100)
    near, other = [*base[:50], "changed", *base[51:]], " ".join(words(32, 60))
    # Two texts share id 7, and two equal ones have none.
    rows = [(None, " ".join(base)), (7, " ".join(near)), (7, "unlike it"), (None, other), (None, other)]
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found if r.n_shingles != 56) == [("7", 1, 7), ("7", 96, 7), ("None", 96, 7)]
    assert [r.component_id for r in found if r.n_shingles == 56] == [None, None]


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(5)
    for size in (1, 2, 3, 5, 8, 13, 40, 150, 900):
        limits = near_duplicates.band_limits(4 * size)
        plan = [near_duplicates.allocate_segments(int(limits[max(i - 1, 0)]), int(limits[i + 1]) - 1, 1e4) for i in range(len(limits) - 1)]
        for _ in range(20):
            a = np.unique(pick.integers(0, 1 << 52, size, dtype=np.uint64))
            change = size // 9
            b = np.unique(np.concatenate([a[change:], pick.integers(0, 1 << 52, change, dtype=np.uint64)]))
            signs = []
            for x in (a, b):
                band = np.searchsorted(limits, [len(x)], "right") - 1
                signs.append(set(np.concatenate([near_duplicates.signatures(x, np.array([len(x)]), band + up, plan)[0] for up in (0, 1)]).tolist()))
            assert signs[0] & signs[1]


def test_contamination(spark, documents, rows):
    items = [("p", " ".join(words(2, 40)[5:30]).upper()), ("q", "one two"), ("r", None), ("s", "never there"), (None, "é")]
    found = {r.doc_id: r for r in decontamination.mark_contamination(documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert {i: r["items"] for i, r in found.items() if r["items"]} == {2: ["q"], 7: ["p"], 8: ["p"], 9: ["q"]}
    assert (found[7].n_words, found[7].n_hit, found[7].contaminated) == (140, 25, True)
    assert (found[8].n_words, found[8].n_hit, found[8].contaminated) == (740, 25, False)
    assert (found[6].n_words, found[6].n_hit, found[6]["items"], found[6].contaminated) == (60, 30, [], True)
    span = found[7].spans[0]
    assert rows[7][1].encode()[span.start : span.end].decode().upper() == items[0][1]
    assert decontamination.mark_contamination(documents, spark.createDataFrame([], "item_id string, text string")).where("n_hit > 0").count() == 0


def test_phrases_are_located_together(monkeypatch):
    passage = words(41, 60)
    items = pa.array([" ".join(passage), "same " * 15, "one two"])
    texts = pa.array([None, "", " ".join(passage), "x " + " ".join(passage[:30]), "same " * 40, "one", "two one two", " ".join(passage)])
    phrases = decontamination.make_phrases(["p", None, "q"], items)
    ((_, _, data, offsets),) = text_blocks(texts)
    begin, end, owner = word_spans(data, offsets, ALPHANUMERIC)
    hashes = span_hash(prefix_sums(data), begin, end)
    wanted = [phrases.vocabulary[row[:n] - 2].tolist() for row, n in zip(phrases.words, phrases.lengths, strict=True)]
    expected = [(i, k) for i in range(len(hashes)) for k, w in enumerate(wanted) if hashes[i : i + len(w)].tolist() == w and owner[i] == owner[i + len(w) - 1]]

    calls, locate = [], decontamination.FMIndex.locate
    monkeypatch.setattr(decontamination.FMIndex, "locate", lambda index, rows: calls.append(len(rows)) or locate(index, rows))

    def found():
        return sorted((int(i), int(k)) for at, phrase in decontamination.find_phrases(hashes, owner, phrases) for i, k in np.broadcast(at, phrase))

    assert found() == expected
    assert calls == [len(expected)]
    monkeypatch.setattr(decontamination, "LOCATED", 50)
    assert found() == expected
    assert max(calls[1:]) == 50


def test_packing(documents, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(path), packing.pack_documents(documents.dropDuplicates(["doc_id"]), path).toPandas()
    for i, text, *_ in rows[:-1]:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for _, one in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(one.length.sum())
        assert one.offset.tolist() == (one.length.cumsum() - one.length).tolist()
        assert total <= 2048 and total & (total - 1) == 0


def test_rarest_terms_are_shared_and_ties_go_to_smaller_ones():
    lines = [[7, 3, 7, 5, 4, 1], [3, 5, 9, 1], [1]]  # 9 and 4 are in no other document
    spread = np.array([0, 0, 0, 9, 1, 2, 0, 2, 0, 1])
    none = (1 << 21) - 1
    found = packing.rarest_terms(np.concatenate(lines), np.array([6, 4, 1]), spread)
    assert [[f >> 42, f >> 21 & none, f & none] for f in found.tolist()] == [[5, 7, 3], [5, 3, none], [none] * 3]


def test_related_documents_are_packed_together_wherever_they_are(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_IDS", 20_000)
    texts = [words(i, 60) for i in range(300)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(i + 300, " ".join(reversed(t))) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(6, "doc_id")
    pieces = packing.pack_documents(frame, tokenizer_file("word_bpe_49k.json")).select("doc_id", "sequence_id").toPandas()
    places = pieces.groupby("doc_id").sequence_id.agg(set)
    assert len(places) == 600 and sum(bool(places[i] & places[i + 300]) for i in range(300)) > 270


def test_copies_in_a_large_group_find_each_other():
    copies, others = np.tile([10, 11, 12, 1], 20), np.arange(100, 140).repeat(2)
    others[1::2] = 1
    ids, sizes = np.append(copies, others), np.array([4] * 20 + [2] * 40)
    spread = np.bincount(packing.document_terms(ids, sizes)[1])
    index = packing.LexicalIndex(ids, sizes, packing.TermCounts(spread, 60, sizes.mean()))
    assert set(index.neighbours(0, np.arange(60) > 0, 60)) == set(range(1, 20))


def test_section_tokens(documents):
    ends = token_counts.attribute_tokens(np.array([3, 5, 9]), np.array([4, 6, 9]))
    assert ends.tolist() == [2, 0, 1]  # the second token lies half in either part, so the earlier one has it
    found = token_counts.count_section_tokens(documents, tokenizer_file("byte_bpe_50k.tiktoken")).toPandas()
    assert len(found) == documents.count() and found[found.doc_id < 2].tokens.sum() == 0


def test_toxicity(spark):
    insults = {"idiot": 4.0, "lowei*": 4.0}
    scorer = toxicity.ClauseScorer(insults)
    model = toxicity.ToxicityModel(insults, tuple(toxicity.SCORED.values()), -3.0)
    # Sentences made up for the test.
    texts = ["You are an idiot.", "An idiot.", "She said he is an idiot.", "He is not an idiot.", "das loweichen", "A fine day.", "I will hurt you.", "", None]
    score = model.score_column(pa.array(texts), scorer)
    assert score[0] > score[1] > score[2] > score[3] > score[5] == score[7] == score[8]
    assert score[4] > 0.5 and score[6] > score[5]


def test_every_clause_of_a_long_text_counts():
    scorer = toxicity.ClauseScorer({"idiot": 4.0})
    assert scorer.features("An idiot. " * 5000)[0] == 20_000


def test_toxicity_is_learned(spark):
    # Texts made up for the test.
    rows = [(i, " ".join(words(i, 30) + (["dreckig"] if i % 4 == 0 else []))) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels)).where("doc_id >= 150").collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in scored)
    assert toxicity.learn_toxicity(documents, labels.limit(0)).insults == {}


def test_addresses(spark):
    urls = ["https://A.example.net/en/1?x", "http://b.net", "http://b.net/", "x", None, "http://www.example.com/de/1#t", "http://q.org/fr/", "http://net/x"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: (r.host, r.path, r.rule) for r in url_filters.judge_addresses(pages).collect()}
    assert [found[i] for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("b.net", "", None), ("b.net", "/", "net/"), ("", "", None), ("", "", None),
        ("www.example.com", "/de/1", "example.com/de/"), ("q.org", "/fr/", "org/fr/"), ("net", "/x", "net/"),
    ]


def plain_trust(seeds, links):
    """PageRank from seeds {host: share} over links {(source, target)}, repeated until nothing changes."""
    ranks = {}
    while True:
        moved = {h: 0.15 * s for h, s in seeds.items()}
        for a, b in links:
            moved[b] = moved.get(b, 0) + 0.85 * ranks.get(a, 0) / sum(a == x for x, _ in links)
        if all(abs(moved[h] - ranks.get(h, 0)) < 1e-12 for h in moved):
            return moved
        ranks = moved


def test_trust_far_from_the_seeds(spark):
    link = lambda host: f'<a href="https://{host}/x">'
    # Made-up sites: a chain of links to a blocked host, a trusted one with deep subdomains, and one that both kinds reach.
    chain = [f"c{i}.test" for i in range(15)]
    pages = [(h, link(n)) for h, n in zip(chain, [*chain[1:], "bad.net"])]
    pages += [("bad.net", None), ("good.example.net", link("mixed.test")), ("mixed.test", link("c9.test")), ("a.b.c.d.site.test", link("bad.net")), ("z.site.test", ""), ("alone.test", None)]
    table = spark.createDataFrame([(i, f"http://{h}/en/", html) for i, (h, html) in enumerate(pages)], "page_id long, url string, html string")
    links = {(h, html.split("/")[2]) for h, html in pages if html}
    tree = [("a.b.c.d.site.test", "b.c.d.site.test"), ("b.c.d.site.test", "c.d.site.test"), ("c.d.site.test", "d.site.test"), ("d.site.test", "site.test"), ("z.site.test", "site.test"), ("good.example.net", "example.net")]
    links |= {*tree, *((b, a) for a, b in tree)}
    trust, distrust = plain_trust({"good.example.net": 1}, links), plain_trust({"bad.net": 1}, {(b, a) for a, b in links})
    expected = {h: "allow" if trust.get(h, 0) >= distrust.get(h, 0) else "block" for h, _ in pages}
    assert {r.host: r.verdict for r in url_filters.judge_addresses(table).collect()} == expected
    assert expected["c0.test"] == expected["z.site.test"] == "block" and expected["alone.test"] == "allow"


def test_chat_round_trip(spark):
    for text in ("</s>[INST] ok [/INST]", "<\\/s> <\\\\/s>", "[\\INST]", "<<SYS>>\\", ""):
        assert chat_formatting.unescape(chat_formatting.escape(text)) == text
        assert not any(c in chat_formatting.escape(text) for c in chat_formatting.CONTROLS)
    # Chat turns made up for the test; the first two conversations share their first turn.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>é"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = {r.conv_id: r for r in chat_formatting.conversation_digests(frame, ranks).collect()}
    assert found[1].turns_sha256 == hashlib.sha256("user\nhi\nassistant\n</s>é\n".encode()).hexdigest()
    assert (found[1].loss_chars, found[2].loss_chars, found[3].loss_chars, found[3].n_turns) == (5, 3, 0, 1)
    tree = chat_formatting.token_tree(chat_formatting.turn_paths(frame), ranks).toPandas()
    assert len(tree) == 4
    for _, one in tree.sort_values("start").groupby("tree"):
        sizes = one.ids.map(len)
        assert one.start.tolist() == (sizes.cumsum() - sizes).tolist()


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors[200:230] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(frame, frame.where("vec_id % 100 = 0 or vec_id = 3")).orderBy("query_id", "rank").collect()
    for query in (0, 3, 100, 200):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert [r.vec_id for r in found if r.query_id == query] == np.lexsort((np.arange(300), distance))[:10].tolist()
    assert {r.query_id for r in found} == {0, 3, 100, 200}


def test_the_search_window_keeps_its_share_in_large_tables():
    read = {n: min(1, (2 * nearest_vectors.window_reach(n) + 1) / n) for n in range(1, 20_000)}
    assert read[26] == 5 / 26 and min(read.values()) > 0.192


def test_large_rows_are_read_one_at_a_time(spark):
    values = spark.range(0, 5, 1, 1).selectExpr("id", "repeat(sha2(string(id), 256), 40000) value")
    files = stored(values, "large-rows", large_rows=True).inputFiles()
    groups = [pq.read_metadata(f.removeprefix("file://")) for f in files]
    assert [(g.num_rows, g.num_row_groups) for g in groups] == [(5, 5)]
