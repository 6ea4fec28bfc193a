"""contrail: flight-operations analytics on Spark.

Reads flights, airlines and airports tables, and builds result tables
("marts") and analyses over them with the DataFrame API. Every query is a
function from DataFrames to a DataFrame; job functions add reading from a
data folder and writing results.
"""

__version__ = "0.1.0"
