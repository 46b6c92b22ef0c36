"""starmart: a Spark-native sales warehouse for a digital music store.

The package loads the store's catalogue, customer and sales tables (from Parquet
tables or landed CSV files and SQL dumps), checks them against their declared
schema, builds two star schemas, and answers the dashboard and analytics
reports over them.  Every job is a DataFrame plan that Spark optimises and runs
on a cluster; nothing is collected to the driver beyond bounded results.
"""

__all__ = ["schemas"]
