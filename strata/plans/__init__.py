"""Warehouse jobs: Bronze landing, Silver cleansing, Gold publishing, audits,
reports and incremental maintenance.  Each public job named like a query takes
``(spark, folder)`` where ``folder`` holds the raw tables, and returns a lazy
DataFrame."""
