"""sonicat: clean, model, audit and reconcile two music catalogues on Spark.

The flat catalogue arrives as headerless tab-separated dumps (one table per
entity plus a shared lookup table); the nested catalogue arrives as one JSON or
XML document per artist or label. The package turns both into typed, linked
tables, checks their keys, repairs missing parent records, runs reports and
measures how far the two catalogues overlap. Every step is a DataFrame plan.

Layout:

- ``functions``  column expressions (sentinel, integer, flag, date, time parsing)
- ``sources``    readers and writers (Parquet tables, delimited dumps, JSON, XML)
- ``operators``  table-level building blocks (cleaning, nested models, audits,
                 repair, overlap, graph walks, sketches, classifier)
- ``plans``      reports, published views and the two catalogue jobs
- ``streaming``  Structured Streaming variants of the cleaning and modeling jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
