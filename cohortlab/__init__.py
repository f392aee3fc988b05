"""cohortlab: experiment design and analysis as Spark DataFrame jobs.

The library turns the tables of a between-subjects experiment (a study spec,
a participant cohort, a log of language-model calls and the cleaned answer
table) into tidy result DataFrames: collection bookkeeping, answer cleaning,
two-sample tests, cluster-robust regression, ANOVA, mediation, bootstrap
intervals and report text.  Every function takes and returns DataFrames and
leaves the physical plan to Spark.
"""

__version__ = "0.1.0"
