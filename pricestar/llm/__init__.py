"""Text operators for preparing training corpora.

Every operator takes and returns DataFrames; the query functions beside them take
``(spark, input_dir)`` and read ``<input_dir>/<table>.parquet``.  Models are trained on
bounded samples of labelled rows; everything else covers every row.
"""
