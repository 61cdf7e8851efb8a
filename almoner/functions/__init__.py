"""Column expression helpers.

Each helper takes and returns Spark SQL expression strings for use with ``selectExpr``, ``where`` or
:func:`almoner.functions.columns.named_columns`. All of them compile to built-in expressions.
"""
