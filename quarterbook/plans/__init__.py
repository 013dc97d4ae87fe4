"""Batch jobs that read input directories, apply operators, write any outputs and return a result.

Most take ``data_dir``, the directory containing the input tables. Jobs that write output take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
