"""Column expressions: cleaning, text, time, numbers and geometry.

Every function returns a Spark Column built from built-in expressions, so it
runs inside whole-stage codegen on the executors; none is a Python UDF.
"""
