"""codeweave: Spark jobs for coded public-health data.

One diagnosis code system (ICD-10 substance-use codes F10-F19 by default) links
three kinds of source: count tables (deaths, emergency visits), a graph of codes,
and free clinical text.  The package cleans and conforms each source, tags text
with codes, unifies the sources in common views and answers questions with
aggregations, trends, correlations, graph measures and TF-IDF retrieval.  Every
operator takes and returns Spark DataFrames so that the work runs on the cluster.
"""

__version__ = "0.1.0"
