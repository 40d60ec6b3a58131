"""Job-posting analytics on Spark.

Turns landed job-search result pages into a raw zone of postings, derives skills,
workplace type and required years of experience from the description text with
native Spark expressions, and builds the count tables, quality checks, market
segments and history views a job-market dashboard reads.

Every operator is a function from DataFrames (or Columns) to DataFrames, so a
caller composes them and Catalyst plans the whole job.  Functions that write
data take their output location as an argument.
"""

__version__ = "0.1.0"
