"""innledger: a Spark warehouse for accommodation capacity and company tax figures.

The package turns periodic register and tax extracts into a bronze, silver and
gold warehouse:

* ``sources``    read landed files and bronze tables, and write bronze periods;
* ``functions``  column expressions (payload parsing, identifiers, keys, masks);
* ``operators``  reusable DataFrame -> DataFrame steps (cleaning, reshaping,
                 as-of lookups, slowly changing dimensions, quality checks);
* ``plans``      the warehouse models and jobs that compose the operators;
* ``streaming``  the incremental lake mirror.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
