"""recordprep: Spark jobs that turn heritage-building register exports into
validated, retrieval-ready records.

The package is organised by what each module offers:

* ``functions``  - Column expressions (fingerprints, text cleaning,
  normalization, geography, entity rules).
* ``sources``    - readers and writers (tables, received CSV files, stage
  stores, Parquet and JSON-lines sinks).
* ``operators``  - DataFrame-to-DataFrame transforms (incremental loads,
  contracts, snapshots, audits, spatial, graph, similarity, learning).
* ``plans``      - the staged load (ingest, clean, normalize, enrich) and the
  named jobs that run over a folder of tables.
* ``streaming``  - Structured Streaming versions of the loading jobs.
"""

__version__ = "0.1.0"
