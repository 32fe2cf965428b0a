"""Rail service analytics on Spark.

Turns a GTFS timetable feed, keyed night-train records and flat trip exports into
one trip table, cleans and audits it, loads it into a star schema warehouse with a
quality history, answers search, ranking and coverage queries over it, trains and
applies models of weekly frequency, and computes windowed request metrics over
tables or streams.
"""

__version__ = "0.1.0"
