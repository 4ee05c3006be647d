"""Build Column expressions once per Spark session.

The decoders here are large expression trees that only refer to columns by name, so
they do not depend on any DataFrame.  Building one takes hundreds of calls into the
JVM; caching the finished Columns per running SparkContext lets every job reuse them.
"""

from __future__ import annotations

import functools


def per_session(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def cached(*args):
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        key = (id(sc), sc.applicationId if sc is not None else None, args)
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return cached
