"""salesmith: retail sales ETL and analytics on Apache Spark.

The library reads order lines, product and customer dimensions and landed
responses of a daily GBP to THB exchange-rate feed, prices every line in THB,
removes duplicate and invalid lines while accounting for every dropped row,
publishes repeatable snapshots, and answers the usual sales questions on top
of the clean table. Every step is a lazy Spark DataFrame transformation; I/O
sits at the edges.
"""

__version__ = "0.1.0"
