"""carespark: Spark-native analytics over FHIR R4 health records.

The package turns exported FHIR resources (NDJSON lines, Bundles, typed
resource tables) into analysis-ready DataFrames: flattened risk views,
terminology-aware cohorts, unit-aware quantity comparison, questionnaire
outlines and answers, extension reads, merges and streaming ingest.

Every operator is a plain function from DataFrames (or Columns) to
DataFrames (or Columns), built from Spark SQL built-ins so that Catalyst
plans, prunes and pushes down the work.

Layout:

* ``sources``    reading tables, NDJSON exports, manifests and Bundles; sinks
* ``functions``  Column-level helpers (collections, references, SQL functions)
* ``operators``  DataFrame-level building blocks (terminology, quantities,
                 reverse resolution, questionnaires, extensions, merge)
* ``plans``      end-to-end jobs, each a function ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs over Bundle and NDJSON files
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
