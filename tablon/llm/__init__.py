"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Each operator takes and returns DataFrames;
:mod:`tablon.llm.jobs` applies them to the tables in a data folder.

Documents have the columns ``doc_id`` (bigint) and ``text``. Row-wise operators add their columns to the input,
overwriting existing columns of the same name. Cross-row operators return a DataFrame with its own schema and
ignore extra input columns.
"""
