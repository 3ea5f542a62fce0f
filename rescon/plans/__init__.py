"""End-to-end jobs over a folder of landed tables.

Every job takes a ``SparkSession`` and the folder holding the landed tables
(``attribute_lines``, ``pair_lines`` and ``narrow_lines`` as Parquet) and
returns a DataFrame.  The folder is an argument; nothing here names a
particular location.
"""
