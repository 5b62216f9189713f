"""Batch operators over the raw post feed (``post_messages``).

A message is identified by ``msg_id``; rows sharing one are landed copies
and count once.  A post re-delivered under a new ``msg_id`` is a separate
message (``dedup_posts`` collapses those by post id).  Parsing is a narrow
per-row step; the only shuffles are the msg_id de-duplication and the
aggregations themselves, all with map-side partial aggregation so the
automated account that holds a tenth of the feed is combined before it
crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.posts import drop_reason, parse_payload
from tessera.functions.text import clean_post_text, split_on_spaces, words
from tessera.functions.time import seconds_between, utc_day, utc_hour
from tessera.operators.ordering import global_row_number


def parsed_messages(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct msg_id with parsed post fields.

    The parse runs before the de-duplication and only ``columns`` (plus
    msg_id) cross the shuffle, so JSON text is not shuffled.  Rows sharing a
    msg_id are exact copies, so their parsed fields are equal and a plain
    ``distinct`` removes them: a hash aggregation with map-side combining,
    instead of the sort-based aggregation a keep-first de-duplication needs.
    """
    parsed = parse_payload(raw.select("msg_id", "received_at", "payload"))
    if columns is not None:
        keep = ["msg_id"] + [c for c in columns if c != "msg_id"]
        parsed = parsed.select(*keep)
    return parsed.distinct()


def valid_messages(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct valid messages (JSON object with a user object, lang and post text)."""
    needed = list(dict.fromkeys(columns + ["valid"]))
    return parsed_messages(raw, needed).where("valid").select(*(["msg_id"] + [
        c for c in columns if c != "msg_id"]))


def original_en_messages(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct valid messages with lang exactly 'en' and no retweeted_status key."""
    needed = list(dict.fromkeys(columns + ["original_en"]))
    return parsed_messages(raw, needed).where("original_en").select(*(["msg_id"] + [
        c for c in columns if c != "msg_id"]))


def parse_posts(raw: DataFrame) -> DataFrame:
    """One typed row per distinct msg_id; flagged rows carry only their error."""
    p = parsed_messages(raw, ["post_id", "created_at", "lang", "screen_name", "text",
                              "full_text", "has_retweet_key", "error"])
    return p.select("msg_id", "post_id", "created_at", "lang", "screen_name", "text",
                    "full_text", "has_retweet_key", "error")


def flagged_messages(parsed: DataFrame) -> DataFrame:
    """The messages set aside by parsing, with their reason."""
    return parsed.where(F.col("error").isNotNull()).select("msg_id", "error")


def extract_post_text(raw: DataFrame) -> DataFrame:
    """Author handle and full post text of every message with a user object."""
    p = parsed_messages(raw, ["screen_name", "post_text", "has_user"])
    return (p.where(F.col("has_user") & F.col("post_text").isNotNull())
             .select("msg_id", "screen_name", "post_text"))


def filter_original_posts(raw: DataFrame) -> DataFrame:
    """English originals: lang exactly 'en' and no retweeted_status key."""
    return original_en_messages(raw, ["post_id", "screen_name", "post_text"])


def clean_posts(raw: DataFrame) -> DataFrame:
    """Every valid message's text with mentions, URLs, line feeds and emoji removed."""
    v = valid_messages(raw, ["post_text"])
    return v.select("msg_id", "post_text", clean_post_text("post_text").alias("clean_text"))


def one_per_text(phrases: DataFrame) -> DataFrame:
    """Active phrases, one row for each distinct text, so that a repeated one counts a post once."""
    return (phrases.where(F.col("active")).groupBy("phrase")
            .agg(F.min("phrase_id").alias("phrase_id"), F.first("active").alias("active")))


def match_phrases(posts: DataFrame, phrases: DataFrame, text_col: str = "post_text",
                  key: str = "msg_id", carry: list[str] | None = None) -> DataFrame:
    """(key, phrase_id, phrase, *carry) for every post holding all tokens of an active phrase.

    Each phrase is looked up by its longest token, which is rarer than the
    others as a rule: the posts' distinct tokens join the phrases on it, and
    the phrase's other tokens are checked in the same row.  A phrase without
    any letter or digit has no tokens and matches nothing.
    """
    carry = [c for c in (carry or []) if c not in (key, "phrase_id", "phrase")]
    longest = F.array_max(F.transform("_need", lambda t: F.struct(F.length(t).alias("n"), t.alias("token"))))
    wanted = (phrases.where(F.col("active"))
              .select("phrase_id", "phrase", F.array_distinct(words("phrase")).alias("_need"))
              .where(F.size("_need") > 0).withColumn("_token", longest["token"]))
    tokens = posts.select(key, *carry, F.array_distinct(words(text_col)).alias("_held"))
    return (tokens.select("*", F.explode("_held").alias("_token")).join(wanted, "_token")
            .where(F.size(F.array_except("_need", "_held")) == 0)
            .select(key, "phrase_id", "phrase", *carry))


def track_keywords(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """Valid messages of any language matched to active phrases."""
    return match_phrases(valid_messages(raw, ["post_text"]), phrases)


def tracked_original_posts(raw: DataFrame, phrases: DataFrame,
                           columns: list[str]) -> DataFrame:
    """Original English messages that match at least one active phrase (one row each).

    The columns travel through the match, so the feed is read and parsed once.
    """
    keep = ["msg_id"] + [c for c in columns if c != "msg_id"]
    base = original_en_messages(raw, list(dict.fromkeys(columns + ["post_text"])))
    return match_phrases(base, phrases, carry=keep).select(*keep).distinct()


def clean_tracked_posts(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every tracked original English post, cleaned and numbered by msg_id."""
    t = tracked_original_posts(raw, phrases, ["post_id", "screen_name", "post_text"])
    numbered = t.select("msg_id", "post_id", "screen_name",
                        clean_post_text("post_text").alias("clean_text"))
    return global_row_number(numbered, "msg_id").select(
        "seq", "msg_id", "post_id", "screen_name", "clean_text")


def dedup_posts(raw: DataFrame) -> DataFrame:
    """One row per post id: first delivery, delivery count and arrival range."""
    p = (parsed_messages(raw, ["post_id", "received_at", "error"])
         .where(F.col("error").isNull() & F.col("post_id").isNotNull()))
    first = F.min(F.struct("msg_id", "received_at"))
    return (p.groupBy("post_id")
             .agg(first.alias("first"), F.count("*").alias("deliveries"),
                  F.min("received_at").alias("first_received_at"),
                  F.max("received_at").alias("last_received_at"))
             .select("post_id", F.col("first.msg_id").alias("msg_id"), "deliveries",
                     "first_received_at", "last_received_at"))


def post_filter_audit(raw: DataFrame) -> DataFrame:
    """Messages per drop reason (or 'kept'); sums to the distinct msg_id count."""
    p = parsed_messages(raw, ["error", "valid", "lang", "has_retweet_key"])
    return p.groupBy(drop_reason().alias("reason")).agg(F.count("*").alias("messages"))


def tracked_phrase_counts(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """Matching original English posts and distinct authors per active phrase."""
    posts = original_en_messages(raw, ["screen_name", "post_text"])
    m = match_phrases(posts, phrases, carry=["screen_name"])
    agg = m.groupBy("phrase_id").agg(F.count("*").alias("posts"),
                                     F.countDistinct("screen_name").alias("authors"))
    active = phrases.where(F.col("active")).select("phrase_id", "phrase")
    return (active.join(agg, "phrase_id", "left")
                  .select("phrase_id", "phrase",
                          F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                          F.coalesce("authors", F.lit(0)).cast("long").alias("authors")))


def posts_per_user(raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` authors by valid messages; ties by name in code-point order."""
    v = valid_messages(raw, ["screen_name"]).where(F.col("screen_name").isNotNull())
    counts = v.groupBy("screen_name").agg(F.count("*").alias("posts"))
    # orderBy + limit plans as a distributed top-k, not a global sort.
    best = counts.orderBy(F.desc("posts"), F.asc("screen_name")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("posts"), F.asc("screen_name")))
    return best.select(rank.alias("rank"), "screen_name", "posts")


def author_language_mix(raw: DataFrame) -> DataFrame:
    """Valid messages of each author by exact lang value, and their share of the author's messages."""
    counts = (valid_messages(raw, ["screen_name", "lang"]).where(F.col("screen_name").isNotNull())
              .groupBy("screen_name", "lang").agg(F.count("*").alias("messages")))
    total = F.sum("messages").over(Window.partitionBy("screen_name"))
    return counts.withColumn("share", F.col("messages") / total)


def post_volume_by_hour(raw: DataFrame) -> DataFrame:
    """Hourly valid messages, original English ones and late arrivals."""
    v = valid_messages(raw, ["created_at", "received_at", "lang", "has_retweet_key"])
    v = v.where(F.col("created_at").isNotNull())
    orig = (F.col("lang") == "en") & ~F.col("has_retweet_key")
    late = seconds_between(F.col("received_at"), F.col("created_at")) > 300
    return (v.groupBy(utc_hour(F.col("created_at")).alias("hour_start"))
             .agg(F.count("*").alias("messages"),
                  F.count(F.when(orig, 1)).alias("originals_en"),
                  F.count(F.when(late, 1)).alias("late")))


def late_posts(raw: DataFrame, max_delay_seconds: float = 300.0) -> DataFrame:
    """Messages received more than ``max_delay_seconds`` after their creation."""
    p = parsed_messages(raw, ["post_id", "created_at", "received_at", "error"])
    p = p.where(F.col("error").isNull() & F.col("created_at").isNotNull())
    delay = seconds_between(F.col("received_at"), F.col("created_at"))
    return (p.select("msg_id", "post_id", "created_at", "received_at",
                     delay.alias("delay_seconds"))
             .where(F.col("delay_seconds") > max_delay_seconds))


def cleaned_original_tokens(raw: DataFrame) -> DataFrame:
    """Space-split tokens of every cleaned original English post."""
    posts = original_en_messages(raw, ["post_text"])
    return posts.select(F.explode(split_on_spaces(clean_post_text("post_text"))).alias("word"))


def post_word_counts(raw: DataFrame) -> DataFrame:
    """Occurrences of each exact space-separated token over cleaned originals."""
    return cleaned_original_tokens(raw).groupBy("word").agg(F.count("*").alias("count"))


def approx_distinct_authors(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC day (HyperLogLog++, relative error ``rsd``)."""
    v = valid_messages(raw, ["created_at", "screen_name"]).where(F.col("created_at").isNotNull())
    return (v.groupBy(utc_day(F.col("created_at")).alias("day"))
             .agg(F.approx_count_distinct("screen_name", rsd).alias("authors_estimate")))


def top_words(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased letter-and-digit words of cleaned originals.

    Counts are exact: the word count aggregates map-side, so each task ships
    one row per distinct word it saw and a hot word is never one huge group;
    the top-k is a distributed take-ordered.  Exact counts satisfy any
    error bound an estimate would have to meet.
    """
    posts = original_en_messages(raw, ["post_text"])
    toks = posts.select(F.explode(words(clean_post_text("post_text"))).alias("word"))
    counts = toks.groupBy("word").agg(F.count("*").alias("count_estimate"))
    best = counts.orderBy(F.desc("count_estimate"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count_estimate"), F.asc("word")))
    return best.select(rank.alias("rank"), "word", "count_estimate")
