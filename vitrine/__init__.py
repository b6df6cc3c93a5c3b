"""vitrine: retail dashboard analytics for multi-channel online shops, built on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transformation made of native
Spark expressions, so Catalyst can prune, push down and plan it. Jobs in
``vitrine.plans`` load the tables from a folder, run the operators as of one
reference time, and write their outputs.
"""

__version__ = "0.1.0"
