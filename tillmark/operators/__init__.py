"""``DataFrame -> DataFrame`` operators. Each processes all categories and periods in one plan.

Most are lazy. Those that reuse an intermediate result materialize it to shared storage, and
therefore trigger Spark jobs when called.

Windows and set aggregations list the household or basket key first. Spark sorts by a prefix of the
first key, so a high-cardinality ID resolves far more comparisons than a category does.
"""
