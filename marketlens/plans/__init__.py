"""The reports and analyses, as functions from DataFrames to DataFrames."""
