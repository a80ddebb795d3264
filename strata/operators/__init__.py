"""Table operators: DataFrame -> DataFrame steps shared by the warehouse jobs.

Operators take column names and rules as arguments and know nothing of CRM or
ERP tables; the jobs in ``strata.plans`` hold those rules.
"""
