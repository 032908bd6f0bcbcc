"""Operations for preparing language-model training data with Spark.

Each module holds one operator: a function (or small class) from DataFrames
to DataFrames with its own parameters, and a query that applies it to the
tables of a folder.  The rest of the library does not depend on this package.
"""
