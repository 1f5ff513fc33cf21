"""orderlake: a Spark-native warehouse and analytics library for online-shop order events.

Customer, product, order and delivery events arrive as keyed JSON messages on four topics.
The library decodes and validates them, loads a star schema (customer, product, calendar and
location dimensions around an order fact), keeps a daily sales aggregate, gates the nightly
refresh on data quality, and produces the revenue, customer, regional and pipeline-health
datasets a BI dashboard reads.

Everything is expressed with DataFrame and SQL operators so that Catalyst plans it and the work
runs on executors; the Python side only composes plans.
"""

__version__ = "0.1.0"
