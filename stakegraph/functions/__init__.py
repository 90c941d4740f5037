"""SQL expressions for exact share arithmetic, lot validation, site line parsing and UTC dates.

Expressions are SQL strings rather than ``Column`` objects, which need a JVM call for every operator.
That overhead would dominate query planning time in iterative algorithms.
"""
