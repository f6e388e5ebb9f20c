import bz2
import json
import re
import string
import unicodedata

from pyspark.sql import functions as F

from moodstream.operators.language import FUNCTION_WORDS
from moodstream.plans import archive as P
from moodstream.plans import tweets as PT
from moodstream.sources.archives import parse_tweet_lines, read_comment_archive, read_tweet_archive
from tests import brute

KEEP = set(chr(c) for c in range(0x20, 0x7F)) | {"\t", "\n", "\r"}


def _tokens(text):
    out = []
    for t in re.split(r"[ \t\n\r\f\v]+", (text or "").lower()):
        t = t.strip(string.punctuation)
        if t:
            out.append(t)
    return out


def test_strip_unusual_characters(spark, any_root):
    got = {(r.source_file, r.line_no): (r.body_clean, r.removed) for r in P.strip_unusual_characters(spark, any_root).collect()}
    rows = brute.rows(any_root, "comment_archive")
    assert len(got) == len(rows)
    for r in rows:
        body = r["body"]
        want = None if body is None else "".join(c for c in body if c in KEEP)
        assert got[(r["source_file"], r["line_no"])] == (want, 0 if body is None else len(body) - len(want))


def test_strip_handles_combining_marks_and_is_idempotent(spark):
    text = unicodedata.normalize("NFD", "café") + " ｆｕｌｌ ​soft­hyphen 🚀\tok"
    df = spark.createDataFrame([(text,)], "body string")
    from moodstream.functions.text import strip_unusual
    once = df.select(strip_unusual(F.col("body")).alias("b"))
    assert once.first().b == "".join(c for c in text if c in KEEP)
    assert once.first().b.startswith("cafe ") and once.first().b.endswith("softhyphen \tok")
    assert once.select(strip_unusual(F.col("b"))).first()[0] == once.first().b


def test_filter_english_matches_brute_force(spark, any_root):
    words = set(FUNCTION_WORDS)
    want = {}
    for r in brute.rows(any_root, "comment_archive"):
        toks = _tokens(r["body"])
        if toks and sum(t in words for t in toks) / len(toks) >= 0.15:
            want[(r["source_file"], r["line_no"])] = (len(toks), sum(t in words for t in toks) / len(toks))
    got = {(r.source_file, r.line_no): (r.tokens, r.ratio) for r in P.filter_english_text(spark, any_root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-12 for k, v in want.items())


def test_document_language_check_counts(spark, sf001):
    rows = {r.lang: r for r in P.document_language_check(spark, sf001).collect()}
    assert sum(r.docs for r in rows.values()) == len(brute.rows(sf001, "documents"))
    assert rows["en"].share > 0.8 and all(r.share < 0.2 for k, r in rows.items() if k != "en")


def test_latest_comment_versions_matches_brute_force(spark, any_root):
    best = {}
    for r in brute.rows(any_root, "comment_archive"):
        ret = r["retrieved_on"]
        key = (True, int(ret)) if re.fullmatch(r"[+-]?[0-9]+", ret or "") else (False, 0)
        rank = (*key, r["source_file"], r["line_no"])
        cur = best.get(r["id"])
        best[r["id"]] = (max(cur[0], (rank, r)) if cur else (rank, r), (cur[1] if cur else 0) + 1)
    got = {r.id: r for r in P.latest_comment_versions(spark, any_root).collect()}
    assert got.keys() == best.keys()
    for k, ((_, row), n) in best.items():
        assert (got[k].source_file, got[k].line_no, got[k].versions, got[k].body) == (row["source_file"], row["line_no"], n, row["body"])


def test_comment_csv_reader_by_header_name(spark, tmp_path):
    # Made-up export: reordered columns, an extra one, quoted commas, quotes and a line break.
    csv = ('extra,body,id,created_utc,link_id,subreddit_id,score,stickied\n'
           'x,"first, row",a1,100,t3_a,t5_s,1,False\n'
           'y,"say ""hi""\nthere",a2,101,t3_a,t5_s,,True\n')
    path = tmp_path / "export.csv"
    path.write_text(csv)
    rows = read_comment_archive(spark, str(path)).select("id", "body", "score").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a1", "first, row", "1"), ("a2", 'say "hi"\nthere', None)]


def test_tweet_archive_reader_and_parse(spark, tmp_path):
    # Made-up archive lines: an English tweet, a delete notice, a cut-off line, a French tweet.
    tweet = {"created_at": "Wed Oct 10 20:19:24 +0000 2018", "id_str": "1", "text": "a\nb", "quote_count": 0,
             "reply_count": 1, "retweet_count": 2, "favorite_count": 3, "geo": None,
             "coordinates": {"type": "Point", "coordinates": [1.5, 2]}, "timestamp_ms": "1539202764000", "lang": "en"}
    lines = [json.dumps(tweet), json.dumps({"delete": {"status": {"id": 5}}}), json.dumps(tweet)[:40],
             json.dumps({**tweet, "id_str": "2", "lang": "fr"})]
    folder = tmp_path / "stream" / "2018-10" / "10"
    folder.mkdir(parents=True)
    (folder / "20-000.json.bz2").write_bytes(bz2.compress("\n".join(lines).encode()))
    read = read_tweet_archive(spark, str(tmp_path / "stream"))
    assert [r.line_no for r in read.orderBy("line_no").collect()] == [1, 2, 3, 4]
    good, rejects = parse_tweet_lines(read)
    g = good.collect()
    assert len(g) == 1 and g[0].text == "ab" and g[0].geo == "" and g[0].quote_count == "0"
    assert json.loads(g[0].coordinates) == tweet["coordinates"]
    assert sorted((r.line_no, r.reason) for r in rejects.collect()) == [(2, "missing_keys"), (3, "not_json")]


def test_filter_keywords_matches_brute_force(spark, sf001):
    terms = {"croptocurrency", "bitcoin", "ethereum", "ripple", "litecoin", "tether", "libra", "monero"}
    want = {}
    for r in brute.valid(sf001, "scored_messages", "tweets.scored"):
        found = sorted(set(re.findall(r"[a-z0-9]+", (r["rec"]["text"] or "").lower())) & terms)
        if found:
            want[(r["topic_partition"], r["msg_offset"])] = found
    got = {(r.topic_partition, r.msg_offset): r.matched for r in PT.filter_keywords(spark, sf001).collect()}
    assert got == want and want


def _num(v):
    return int(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0


def test_influence_matches_brute_force(spark, any_root):
    first_msg = {}
    for r in brute.valid(any_root, "scored_messages", "tweets.scored"):
        i = r["rec"]["id_str"]
        if i is not None and (i not in first_msg or brute.arrival(r) < first_msg[i][0]):
            first_msg[i] = (brute.arrival(r), brute.shares(r["rec"])[3])
    first_line = {}
    for r in brute.rows(any_root, "tweet_lines"):
        _, _, obj = brute.classify([], r["line"])
        if obj is not None and isinstance(obj.get("id_str"), str):
            key = (r["file_path"], r["line_no"])
            if obj["id_str"] not in first_line or key < first_line[obj["id_str"]][0]:
                first_line[obj["id_str"]] = (key, _num((obj.get("user") or {}).get("followers_count")),
                                             _num(obj.get("favorite_count")), _num(obj.get("retweet_count")))
    got = {r.id_str: r for r in PT.influence_score(spark, any_root).collect()}
    assert got.keys() == first_msg.keys() & first_line.keys()
    for i, r in got.items():
        c = first_msg[i][1]
        _, f, lk, rt = first_line[i]
        assert (r.followers, r.likes, r.retweets) == (f, lk, rt)
        assert abs(r.influence - c * f * (lk + 1) * (rt + 1)) <= 1e-9 * max(1.0, abs(r.influence))


def test_replay_tweet_archive_matches_brute_force(spark, sf001, tmp_path):
    from moodstream.plans import streams
    want = {}
    for r in brute.rows(sf001, "tweet_lines"):
        reason, _, obj = brute.classify(brute.TWEET, r["line"])
        if reason is None and obj.get("lang") == "en":
            want[(r["file_path"], r["line_no"])] = obj
    got = {(r.file_path, r.line_no): r for r in streams.replay_tweet_archive(spark, sf001, out=str(tmp_path / "rt")).collect()}
    assert got.keys() == want.keys() and want
    for k, obj in want.items():
        for f in brute.TWEET:
            v, text = obj[f], getattr(got[k], f)
            if v is None:
                assert text == ""
            elif isinstance(v, str):
                assert text == v.replace("\n", "")
            elif isinstance(v, bool):
                assert text == ("true" if v else "false")
            elif isinstance(v, (int, float)):
                assert float(text) == v
            else:
                assert json.loads(text) == v


def test_clean_corpus_is_written_as_a_table(spark, sf001, tmp_path):
    path = str(tmp_path / "corpus")
    got = P.clean_comment_corpus(spark, sf001, output=path)
    written = spark.read.parquet(path)
    assert written.count() == got.count() > 0
    assert written.exceptAll(got).count() == 0
    assert written.where(F.col("body_clean").rlike(r"[^\x20-\x7E\t\n\r]")).count() == 0
