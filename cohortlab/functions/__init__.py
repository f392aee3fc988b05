"""Column expressions: scores, bins, clamps, tail probabilities and text formats.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""
