"""Structured Streaming jobs.  Each ``start_*`` function takes a streaming DataFrame (or its
source settings), an output folder and a checkpoint folder, and returns the running
``StreamingQuery``.  Outputs are written so that a restart on the same checkpoint neither
repeats nor loses rows: file sinks keep their own commit log, and ``foreachBatch`` writers
replace the folder of the batch they are given, so a retried batch overwrites itself."""
