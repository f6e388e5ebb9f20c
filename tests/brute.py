"""Plain-Python versions of the record rules, used as independent expectations."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

COMMENT = ["id", "created_utc", "link_id", "subreddit_id", "score", "stickied", "body"]
TWEET = ["id_str", "created_at", "quote_count", "reply_count", "retweet_count", "favorite_count", "geo",
         "coordinates", "timestamp_ms", "lang", "text"]
REQUIRED = {"comments.raw": COMMENT, "tweets.raw": TWEET, "comments.scored": COMMENT + ["sentiment"],
            "tweets.scored": TWEET + ["sentiment"]}
ALPHA = re.compile(r"[a-z]+")


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(root: str, table: str) -> list[dict]:
    """Table rows as dicts; timestamps as naive UTC datetimes, as Spark returns them."""
    return [{k: _naive(v) for k, v in r.items()} for r in pq.read_table(f"{root}/{table}.parquet").to_pylist()]


def classify(required, payload) -> tuple[str | None, list[str], dict | None]:
    if isinstance(payload, bytes):
        try:
            text = payload.decode("utf-8")
        except UnicodeDecodeError:
            return "not_utf8", [], None
    else:
        text = payload
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", [], None
    if not isinstance(obj, dict):
        return "not_json", [], None
    missing = sorted(k for k in required if k not in obj)
    return ("missing_keys", missing, None) if missing else (None, [], obj)


def valid(root: str, table: str, topic: str) -> list[dict]:
    out = []
    for r in rows(root, table):
        if r["topic"] != topic:
            continue
        reason, _, obj = classify(REQUIRED[topic], r["payload"])
        if reason is None:
            out.append({**r, "rec": obj})
    return out


def number(x) -> float:
    return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) and x == x else 0.0


def shares(rec: dict) -> list[float]:
    s = rec.get("sentiment")
    s = s if isinstance(s, dict) else {}
    return [number(s.get(k)) for k in ("neg", "neu", "pos", "compound")]


def stop_set(root: str) -> set[str]:
    return {r["word"].strip().lower() for r in rows(root, "stop_words")}


def kept_words(text, stops) -> list[str]:
    return [t for t in (text or "").lower().split(" ") if ALPHA.fullmatch(t) and t not in stops]


def arrival(r) -> tuple:
    return (r["msg_ts"], r["topic_partition"], r["msg_offset"])


def fold(values, alpha=0.05):
    e = None
    for x in values:
        e = list(x) if e is None else [(1 - alpha) * a + alpha * b for a, b in zip(e, x)]
    return e


def normalised(e):
    t = sum(e)
    return [v / t if t else None for v in e]
