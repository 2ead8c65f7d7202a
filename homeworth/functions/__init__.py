"""Row-level expressions.

Helpers applied to every column of a wide table (``cells``, ``tokens``) return SQL strings, so that a projection
of hundreds of columns needs only one ``selectExpr`` call. The others take and return ``Column`` objects.
"""
