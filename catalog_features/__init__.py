"""Product-catalogue and review analytics on Spark DataFrames.

The package turns a nested product catalogue and its reviews into rating
profiles, flattened catalogue columns, related-product price features,
imputed prices and titles, word embeddings, category encodings and rating
models.  Everything runs as Spark jobs: row logic is ``Column -> Column``,
table logic is lazy ``DataFrame -> DataFrame``, and only fits and writes
start jobs.

Layout:

* ``functions``  - column expressions (category flattening, tokenizing, ...)
* ``operators``  - DataFrame transformations and estimators
* ``sources``    - table readers, the feed-line parser and result sinks
* ``plans``      - end-to-end jobs of the form ``job(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
