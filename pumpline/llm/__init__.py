"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator on DataFrames with its own parameters, and a
``run_*`` function of ``(spark, tables_dir)`` that applies it to a whole
table.  Nothing outside this subpackage imports it.
"""
