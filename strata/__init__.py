"""strata: a layered (bronze / silver / gold) sales warehouse built on PySpark.

Raw CRM and ERP feeds land as typed Bronze tables, are cleansed, repaired and
deduplicated into Silver tables, and are published as a Gold star schema of
customer, product and date dimensions around a sales fact.  Every step is a
DataFrame transformation made of built-in Spark expressions, so Catalyst can
push filters into scans, prune columns and plan joins and aggregations.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
