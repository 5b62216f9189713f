"""Cutting texts into sentences by what the corpus shows about full stops.

'Dr. Smith' is not the end of a sentence: 'Dr' nearly always carries a full
stop, wherever it stands, while most words carry one only where a sentence
ends.  The words that keep their stop are counted over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_sentences, strip_ws

# Outer signs of a token that are neither letters, digits nor full stops at its end.
_OUTER = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}.]+$"


def _bare(token: Column) -> Column:
    """A token without brackets, quotation marks and the like around it, in lower case."""
    return F.lower(F.regexp_replace(token, _OUTER, ""))


def words_with_stop(texts: DataFrame, text_col: str = "text", least: int = 5, share: float = 0.8) -> DataFrame:
    """(word, stops, total) of the words that keep their full stop: lower-cased and without its last stop.

    Such a word occurs at least ``least`` times, and with a stop in at least
    ``share`` of them.  The last word of a text doesn't count, as every text
    ends somewhere.
    """
    tokens = F.split(strip_ws(text_col), r"\p{IsWhite_Space}+")
    inner = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    bare = texts.where(F.col(text_col).isNotNull()).select(F.explode(inner).alias("t")).select(_bare(F.col("t")).alias("t"))
    counts = (bare.groupBy(F.regexp_replace("t", r"\.$", "").alias("word"))
              .agg(F.count_if(F.col("t").endswith(".")).alias("stops"), F.count("*").alias("total")))
    return counts.where((F.col("word") != "") & (F.col("total") >= least) & (F.col("stops") >= share * F.col("total")))


def cut_sentences(texts: DataFrame, keep_stop: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """(key, sentence_no, sentence): ``texts`` cut after '.', '!' and '?', but not after a word of ``keep_stop``.

    ``key`` is unique.  Numbers start at 1.  Texts that are null or blank have
    no sentence.  White space inside a sentence stays, but for that after a
    word that keeps its stop, which becomes one space.
    """
    whole = strip_ws(text_col)
    pieces = texts.where(whole != "").select(key, split_sentences(whole).alias("pieces"))
    # Only the last word of each piece travels to the counts, not the text.
    last = F.transform("pieces", lambda piece: _bare(F.regexp_extract(piece, r"\S+$", 0)))
    ends = (pieces.select(key, F.size("pieces").alias("n"), F.posexplode(last).alias("at", "end"))
            .where((F.col("at") < F.col("n") - 1) & F.col("end").endswith("."))
            .select(key, "at", F.regexp_replace("end", r"\.$", "").alias("word")))
    joined = ends.join(keep_stop.select("word"), "word").groupBy(key).agg(F.collect_set("at").alias("joined"))
    places = F.sequence(F.lit(0), F.size("pieces") - 1)
    stops = F.array_except(places, F.coalesce("joined", F.array().cast("array<int>")))
    cut = pieces.join(joined, key, "left").select(key, "pieces", stops.alias("stops"))

    def sentence(stop: Column, number: Column) -> Column:
        start = F.when(number == 0, 0).otherwise(F.get("stops", number - 1) + 1)
        return F.array_join(F.slice("pieces", start + 1, stop - start + 1), " ")

    return (cut.select(key, F.posexplode(F.transform("stops", sentence)).alias("at", "sentence"))
            .select(key, (F.col("at") + 1).alias("sentence_no"), "sentence"))
