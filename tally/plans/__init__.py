"""Reports and jobs over the sales and school tables.

Every public function takes ``(spark, tables, **parameters)`` where
``tables`` is a folder of Parquet tables, a mapping of name to DataFrame or
a :class:`tally.sources.TableSet`, and returns a lazy DataFrame.
"""
