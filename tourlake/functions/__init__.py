"""Scalar SQL expression builders.

Every function here takes SQL expression strings and returns one, so the same logic works in
``selectExpr``, array lambdas and registered SQL functions, and always runs inside the JVM.
Arguments must be trusted SQL, never user input.
"""
