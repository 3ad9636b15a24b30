"""Text corpus preprocessing for language model training.

Operators are functions on DataFrames, and :mod:`panelspark.llm.jobs` applies them to the corpus
tables. Nothing else in the library depends on this package.

Operators that add columns preserve the input columns, overwriting any that share a name with an
output column. Operators that produce new rows read only the columns they specify.
"""
