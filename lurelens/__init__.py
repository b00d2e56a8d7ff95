"""lurelens: find manipulative sales language in web pages with Spark.

The library turns tables or streams of URLs, fetched HTML or plain text into
urgency, scarcity and social-proof keyword scores, style statistics and TF-IDF
vectors; trains and compares logistic-regression and random-forest detectors;
and gives every page a verdict and a sentiment label.  Everything is expressed
as DataFrame, MLlib and Structured Streaming plans, so it runs unchanged on a
laptop or a large cluster.

Sub-packages:

* ``functions``  -- Column -> Column building blocks (text features, URLs,
  labels, sentiment) plus the small per-row helpers run inside Arrow UDFs.
* ``sources``    -- table readers and writers (Parquet tables, tab-separated
  corpora, in-memory texts, result folders, HTTP fetching).
* ``operators``  -- DataFrame -> DataFrame steps (cleaning, splitting,
  vocabulary and TF-IDF, metrics, fetch-log summaries, keyword reports).
* ``plans``      -- end-to-end jobs over a folder of tables.
* ``streaming``  -- restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
