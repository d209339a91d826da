"""quarry: Spark jobs for card payments, retail orders, flights, postal records and text.

Every job is a DataFrame / SQL / Structured Streaming plan.  Modules:

* ``quarry.functions`` - column expressions (dates, distance, tokens, messages).
* ``quarry.sources``   - readers and writers for CSV, JSON, Parquet, Avro, text, the catalog and streams.
* ``quarry.operators`` - reusable DataFrame transforms (dedupe, checked lookups, top-k, rates, AUC).
* ``quarry.plans``     - the batch jobs, each a function of ``(spark, tables_dir)``.
* ``quarry.streaming`` - the streaming jobs, each returning a ``StreamingQuery``.
* ``quarry.jobs``      - command-line entry points with input and output locations as parameters.
"""

__version__ = "0.1.0"
