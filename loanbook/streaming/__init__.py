"""Structured Streaming jobs over loan files arriving in a folder.

Every job reads new files with the file source, keeps its progress in a
checkpoint folder and writes through an exactly-once sink (the Parquet file
sink, or ``foreachBatch`` writes keyed by the micro-batch id), so it can be
stopped and restarted at any point without losing or doubling rows.  Run a
job with ``once=True`` to process what has arrived and stop
(``availableNow``), or leave it running.
"""
