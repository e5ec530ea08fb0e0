"""delayscope: late-delivery risk analytics for order lines on Apache Spark.

The package profiles order history, derives the features known when an order
is placed, trains and explains a class-weighted random forest, scores orders in
batch or as a stream, aggregates risk over event-time windows, compares logged
predictions with delivered outcomes and reports on the freshness of the logs.

Layout:
    functions/  column expressions (date parsing, ratios, hash buckets, scores)
    sources/    readers and writers for the order tables, events, models
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs that read a table folder and return a DataFrame
    streaming/  Structured Streaming scorer and window aggregate

Run a job from the command line with `python -m delayscope <module>.<job> <tables_dir>`.
"""

__version__ = "0.1.0"
