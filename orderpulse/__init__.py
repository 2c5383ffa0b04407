"""orderpulse: retail order analytics on Spark.

The library turns the raw records of an order system (catalog offers, customer
sign-ups, orders, checkout decisions, payments, carrier updates and the keyed
JSON event stream) into validated tables, per-country product leaderboards and
operational reports.  Every job is a DataFrame -> DataFrame function built from
Spark's built-in operators; batch and streaming share the same transforms.
"""

__version__ = "0.1.0"
