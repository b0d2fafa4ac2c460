"""cardlens: customer analytics for a card issuer, written as Spark DataFrame jobs.

Every operator takes and returns Spark DataFrames; jobs in :mod:`cardlens.plans`
read the raw extract tables from a folder and return one result DataFrame.
"""

__version__ = "0.1.0"
