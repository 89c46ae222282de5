"""urlsift: malicious-URL classification and detector evaluation on Spark.

The package turns labelled URL reports into TF-IDF features, trains Naive
Bayes, logistic regression and linear SVM classifiers, tunes them by
cross-validation and reports their quality -- and the quality of deployed
detectors -- as ordinary DataFrames.

Layout:

* ``functions``  -- column expressions (keyed draws, tokenising, safe ratios).
* ``sources``    -- table readers with declared schemas and CSV feed parsing.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks (sampling,
  features, models, evaluation, distributed running sums).
* ``plans``      -- whole jobs, one function per report, each taking
  ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming versions of the ingest, counting and
  scoring jobs.
"""

__version__ = "0.1.0"
