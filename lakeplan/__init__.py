"""lakeplan: a Spark-native semantic-model catalog and lakehouse design engine.

The package turns a corpus of decomposed BI model files (TMDL text) into a
catalog of tables, columns, measures and relationships, consolidates stored
dictionaries, derives a canonical model with keys, partitioning and history
advice, specifies a Bronze layer, and applies that design to real tables.

Layout:

* ``functions``  scalar ``Column`` rules (identifier and type normalisation,
  DAX cleaning, reference splitting, class labels).
* ``sources``    table readers, versioned dataset writers and the model
  folder data source.
* ``operators``  DataFrame-to-DataFrame operators: parsers, catalog, design,
  quality checks, run bookkeeping, graph walks, usage analytics, sketches.
* ``plans``      end-to-end jobs that read the input tables from a folder and
  return a result DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
