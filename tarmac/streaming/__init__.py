"""Structured Streaming versions of the flight, fact, mart and route jobs.

Raw files arriving in a landing folder are read as a stream; dimensions are static
DataFrames joined to each micro-batch. Results go to file sinks, whose commit log makes
every batch land exactly once: a stream stopped at any point and started again with the
same checkpoint neither loses nor repeats rows.
"""
