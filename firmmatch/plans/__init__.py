"""Predefined pipelines that run on a directory of input tables.

Each pipeline takes ``(spark, input_dir)``, returns a DataFrame and is exposed as a
``python -m firmmatch`` command. Pipelines that write tables also take an ``output_dir`` and return
the output read back from storage. ``defaults`` and ``inputs`` hold shared settings and readers.
"""
