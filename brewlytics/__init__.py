"""brewlytics: review analytics and recommendation on Spark.

The package turns a beer-rating site's crawl and warehouse tables into clean
review sets, profiles users, styles and breweries, derives rating-weighted text
features, and trains and compares recommenders (category baselines, ALS
factorisation, text cosine similarity and per-user Naive Bayes), all as
DataFrame-to-DataFrame functions that Catalyst plans and Spark distributes.

Layout:

* ``sources``   - table readers, the wide review file, the crawl, sinks.
* ``functions`` - Column expressions (hashing, tokenising, numeric parsing).
* ``operators`` - reusable DataFrame operators (cleaning, splits, profiles,
  text features, models, evaluation).
* ``plans``     - named jobs of ``(spark, data_dir)`` that read the tables and
  compose operators into one result.
* ``streaming`` - Structured Streaming jobs over arriving rows.
"""

__all__ = ["session"]
