"""Parsing raw feed messages into typed post fields.

The payload schema is declared, never inferred.  ``from_json`` decodes JSON
escapes (including surrogate pairs); ``json_object_keys`` tells a JSON
object from anything else and sees a key even when its value is null, which
is how retweets are recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.time import parse_post_time

# The fields of a post message that jobs read.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
    ])),
])

# Parsed columns added by ``parse_payload``.
PARSED_COLUMNS = ["error", "post_id", "created_at", "lang", "screen_name", "text",
                  "full_text", "post_text", "has_user", "has_retweet_key", "valid",
                  "original_en"]


def _error(payload: Column, keys: Column) -> Column:
    return (F.when(payload.isNull(), F.lit("null_payload"))
             .when(keys.isNull(), F.lit("malformed")))


def parse_payload(df: DataFrame, payload_col: str = "payload",
                  keep_payload: bool = False) -> DataFrame:
    """Add typed post fields to a frame of raw messages.

    error        'null_payload', 'malformed' (not a JSON object) or null
    post_id      id;  created_at  parsed creation time (UTC)
    lang, screen_name, text, full_text   as given, null when absent or null
    post_text    full_text when present, else text
    has_user     the user value is a non-null object
    has_retweet_key  the key retweeted_status is present, even if null
    valid        a JSON object with a user object, a lang and a post_text
    original_en  valid, lang exactly 'en' and no retweeted_status key
    """
    payload = F.col(payload_col)
    # As the row of a generator the parts are made once; as plain columns they
    # would be parsed anew by every condition that Spark pushes below them.
    parts = F.struct(F.json_object_keys(payload).alias("_keys"), F.from_json(payload, PAYLOAD_SCHEMA).alias("_j"))
    with_parts = df.select("*", F.inline(F.array(parts)))
    k = F.col("_keys")
    p = F.col("_j")
    ok = payload.isNotNull() & k.isNotNull()
    parsed = F.when(ok, p)
    has_user = ok & p["user"].isNotNull()
    post_text = F.coalesce(p["extended_tweet"]["full_text"], p["text"])
    valid = has_user & p["lang"].isNotNull() & post_text.isNotNull()
    has_rt = F.when(ok, F.array_contains(k, "retweeted_status"))
    out = with_parts.select(
        *[c for c in df.columns if keep_payload or c != payload_col],
        _error(payload, k).alias("error"),
        parsed["id"].alias("post_id"),
        parse_post_time(parsed["created_at"]).alias("created_at"),
        parsed["lang"].alias("lang"),
        parsed["user"]["screen_name"].alias("screen_name"),
        parsed["text"].alias("text"),
        parsed["extended_tweet"]["full_text"].alias("full_text"),
        F.when(ok, post_text).alias("post_text"),
        F.coalesce(has_user, F.lit(False)).alias("has_user"),
        has_rt.alias("has_retweet_key"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
    return out.withColumn(
        "original_en",
        F.col("valid") & (F.col("lang") == "en") & ~F.col("has_retweet_key"))


def drop_reason() -> Column:
    """Why a parsed message is dropped from the original-English feed, or 'kept'."""
    return (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(~F.col("valid"), F.lit("missing_field"))
             .when(F.col("lang") != "en", F.lit("not_en"))
             .when(F.col("has_retweet_key"), F.lit("retweet"))
             .otherwise(F.lit("kept")))
