"""Decoding, validating and typing the JSON records carried by message topics.

A topic row holds ``payload`` bytes.  A payload is *valid* for its topic when the bytes
are UTF-8, the text is one JSON object, and every required key of the topic is present
(a key whose value is null counts as present; extra keys are allowed).  Invalid rows get
a reason, checked in the order ``not_utf8``, ``not_json``, ``missing_keys``, and the
sorted list of absent required keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of a raw comment record, in the order producers write them.
COMMENT_FIELDS = ("id", "created_utc", "link_id", "subreddit_id", "score", "stickied", "body")
# Fields of a raw tweet record, in the order producers write them.
TWEET_FIELDS = (
    "id_str", "created_at", "quote_count", "reply_count", "retweet_count", "favorite_count",
    "geo", "coordinates", "timestamp_ms", "lang", "text",
)
SENTIMENT_FIELDS = ("neg", "neu", "pos", "compound")

COMMENTS_RAW = "comments.raw"
TWEETS_RAW = "tweets.raw"
COMMENTS_SCORED = "comments.scored"
TWEETS_SCORED = "tweets.scored"

# Keys a payload must hold, per topic.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    COMMENTS_RAW: COMMENT_FIELDS,
    TWEETS_RAW: TWEET_FIELDS,
    COMMENTS_SCORED: COMMENT_FIELDS + ("sentiment",),
    TWEETS_SCORED: TWEET_FIELDS + ("sentiment",),
}

SENTIMENT_STRUCT = T.StructType([T.StructField(k, T.DoubleType()) for k in SENTIMENT_FIELDS])


def record_schema(fields: Iterable[str], with_sentiment: bool = False) -> T.StructType:
    """All record fields as text (numbers keep their JSON spelling, objects their JSON
    text), plus the nested sentiment numbers when asked for."""
    cols = [T.StructField(f, T.StringType()) for f in fields]
    if with_sentiment:
        cols.append(T.StructField("sentiment", SENTIMENT_STRUCT))
    return T.StructType(cols)


def key_array(keys: Iterable[str]) -> Column:
    return F.array(*[F.lit(k) for k in sorted(keys)])


def required_keys(topic: Column, mapping: Mapping[str, Iterable[str]] = REQUIRED_KEYS) -> Column:
    """The sorted required keys for each row's topic; NULL for an unknown topic."""
    expr = None
    for name, keys in mapping.items():
        expr = F.when(topic == name, key_array(keys)) if expr is None else expr.when(topic == name, key_array(keys))
    return expr


def is_json_object(text: Column) -> Column:
    """Whether text is one whole object in strict JSON; NULL text is not.

    Spark's JSON functions stop at the end of the first value, so the text is parsed as the first of two
    array elements.  The second is a hash of the text, which no text can bring along itself.
    """
    seal = F.xxhash64(text).cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), seal, F.lit("]")), "array<string>", strict)
    # A lambda, so that the text is parsed once for all three conditions.
    whole = F.exists(F.array(pair), lambda p: (F.size(p) == 2) & p[0].isNotNull() & (p[1] == seal))
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & whole, F.lit(False))


def json_string(value: Column) -> Column:
    """A parsed VARIANT value as text if it was a JSON string, else NULL."""
    return F.when(F.call_function("schema_of_variant", value) == "STRING", value.cast("string"))


def json_object_check(text: Column, required: Column, utf8: Column | None = None) -> tuple[Column, Column]:
    """Return ``(reason, missing)`` for JSON text against an array of required keys.

    ``reason`` is NULL for a valid record.  ``missing`` is empty unless the reason is
    ``missing_keys``.
    """
    keys = F.call_function("json_object_keys", text)
    absent = F.array_sort(F.array_except(required, F.coalesce(keys, F.array().cast("array<string>"))))
    checks = []
    if utf8 is not None:
        checks.append((~F.coalesce(utf8, F.lit(False)), "not_utf8"))
    checks += [
        (~is_json_object(text), "not_json"),
        (required.isNull(), "unknown_topic"),
        (F.size(absent) > 0, "missing_keys"),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    missing = F.when(reason == "missing_keys", absent).otherwise(F.array().cast("array<string>"))
    return reason, missing


def classify_messages(messages: DataFrame, mapping: Mapping[str, Iterable[str]] = REQUIRED_KEYS) -> DataFrame:
    """Add ``text``, ``reason`` (NULL when valid) and ``missing`` to topic rows."""
    text = F.col("payload").cast("string")
    utf8 = F.call_function("is_valid_utf8", text)
    reason, missing = json_object_check(text, required_keys(F.col("topic"), mapping), utf8)
    return messages.withColumn("text", text).withColumn("reason", reason).withColumn("missing", missing)


def outcome(reason: Column) -> Column:
    return F.coalesce(reason, F.lit("valid"))


def number_or_zero(x: Column) -> Column:
    """A parsed JSON number, with 0.0 for absent, null or non-numeric values.

    Text such as "NaN" or "Infinity" is read as a number that JSON does not have, so it counts as text.
    """
    return F.when(F.abs(x) < float("inf"), x).otherwise(F.lit(0.0))


def valid_records(messages: DataFrame, topic: str, keep: Iterable[str] = ("topic_partition", "msg_offset", "msg_ts")) -> DataFrame:
    """Valid messages of one topic, with the record fields as top-level text columns.

    Scored topics also get ``neg``, ``neu``, ``pos`` and ``compound`` doubles (0.0 when
    absent, null or not a number).  Null text fields stay NULL; callers choose defaults.
    """
    fields = COMMENT_FIELDS if topic.startswith("comments") else TWEET_FIELDS
    scored = topic.endswith(".scored")
    mine = messages.where(F.col("topic") == topic)
    text = F.col("payload").cast("string")
    utf8 = F.call_function("is_valid_utf8", text)
    reason, _ = json_object_check(text, key_array(REQUIRED_KEYS[topic]), utf8)
    valid = mine.where(reason.isNull())
    rec = F.from_json(text, record_schema(fields, scored))
    cols = [F.col(c) for c in keep] + [rec[f].alias(f) for f in fields]
    if scored:
        cols += [number_or_zero(rec["sentiment"][k]).alias(k) for k in SENTIMENT_FIELDS]
    return valid.select(*cols)


def text_or_empty(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))
