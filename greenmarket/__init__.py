"""Retail sales analytics on Spark.

The package turns four raw inputs of a fresh-produce retail chain (catalog,
sales lines, daily wholesale costs and shrinkage rates) into a star schema
and a set of reports.  Every operator is a lazy ``DataFrame -> DataFrame``
function; only :mod:`greenmarket.sources.warehouse`, the plans and the
streaming jobs touch storage.

Layout:

* ``sources``    raw schemas, typed and validated loads, CSV landing scans,
                 the table store.
* ``functions``  column expressions: exact rounding, calendar attributes,
                 transaction flags.
* ``operators``  dimensions, the fact, reports, ABC analysis, demand series,
                 data-quality checks, approximate summaries, segmentation.
* ``plans``      whole jobs: the warehouse build, view publishing, partition
                 refresh, ad-hoc SQL and one function per named query.
* ``streaming``  Structured Streaming versions of the fact load and the
                 running reports.
"""

__version__ = "0.1.0"
