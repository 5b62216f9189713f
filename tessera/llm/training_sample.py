"""Bounded samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def labelled_sample(docs: DataFrame, label: str, size: int, labels: DataFrame | None = None) -> DataFrame:
    """At most ``size`` different texts with their ``label``, chosen by a hash of the text.

    ``docs`` has the column text, and the label where ``labels`` (text_hash,
    label) doesn't give it; neither holds null labels.  All labels get the same
    number of rows; what a rare one can't fill goes to the others.  Repeated
    rows count once.  Only the chosen texts are shuffled.
    """
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    rows = stored((labels or keyed).select("text_hash", label).distinct(), "labelled-texts")
    counts = rows.groupBy(label).count()
    # Hashes are spread evenly, so the smallest of a label are found in a small range; no task sorts a whole label.
    low = (F.col("text_hash") / 2.0 ** 64 + 0.5) * F.col("count") <= 2 * size + 100
    place = F.row_number().over(Window.partitionBy(label).orderBy("text_hash"))
    chosen = (rows.join(F.broadcast(counts), label).where(low).withColumn("place", place)
              .orderBy("place", "text_hash", label).limit(size).select("text_hash", label))
    # The sample has ``size`` rows at most, so it can be sent to all tasks.
    return (keyed.select("text", "text_hash").join(F.broadcast(stored(chosen, "chosen-texts")), "text_hash")
            .dropDuplicates(["text_hash", label]).select("text", label))
