"""fieldbook: sports analytics on Spark DataFrames.

Play-by-play, pitch tracking, stolen-base feeds and college box scores go in
as tables; profiles, rates, season comparisons, model scores and evaluation
tables come out as tables. Every job is a DataFrame plan that Spark
optimises and distributes; nothing is gathered on the driver except model
parameters and one-row statistics.
"""

__version__ = "0.1.0"
