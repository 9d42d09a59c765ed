"""tripmart: taxi trip feeds to a tested star schema, as Spark DataFrame operators.

Layers, each a plain ``DataFrame -> DataFrame`` function:

* ``sources``    read feed tables and CSV drops, the zone seed, and published tables
* ``functions``  column expressions: parsing, fingerprints, keys, casts, labels
* ``operators``  cleaning, idempotent loading, dimensional models, reports, data tests
* ``streaming``  file-arrival ingest with a durable ledger of loaded file names
* ``plans``      end-to-end jobs that wire the operators over a folder of tables
"""

__version__ = "0.1.0"
