"""tessera: a PySpark engine for labelling and analysing text at scale.

It validates labelled corpora, trains and persists sentiment, topic and
fake-news classifiers with MLlib, scores whole tables, evaluates stored
predictions, and prepares and counts social-media posts in batch and with
Structured Streaming.  Every job is a DataFrame plan: nothing row-level is
collected to the driver.
"""

__version__ = "0.1.0"
