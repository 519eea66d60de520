"""weblens: web access-log analytics as composable Spark DataFrame operators.

Raw log lines become typed requests, successful requests become hits, hits
become anchored sessions, and sessions become behaviours - the sets of pages
a visitor returns to, and the other visitors who share them.  Every operator
is a function from DataFrame to DataFrame built from Spark's own functions,
so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
