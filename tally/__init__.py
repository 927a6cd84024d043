"""tally: sales reporting and relational division on Spark DataFrames.

The package is layered:

* ``tally.sources``   - reading the sales and school tables by name, declared schemas.
* ``tally.functions`` - column expressions with exact semantics (names, money, time).
* ``tally.operators`` - schema-independent DataFrame operators (top-k, division, ...).
* ``tally.plans``     - the reports and jobs built from the operators.
* ``tally.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
