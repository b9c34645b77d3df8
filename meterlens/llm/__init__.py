"""Operators that prepare text for language-model training.

They stand apart from the meter jobs: nothing else in the package imports them.
Each module holds one operator with a general interface (texts, spans, scores,
groups) and a thin job of ``(spark, tables_dir)`` that applies it to the whole
``documents`` or ``pages`` table and returns a digest per row.

Shared rules, unless a docstring says otherwise: a NULL text counts as an empty
one, repeated rows are each processed and returned, an empty table gives an
empty result with the same columns, and input columns that are not named as
arguments never take part.
"""
