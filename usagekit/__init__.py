"""usagekit: app usage analytics on Spark DataFrames.

Turns landed topic records (app reports, bill-import actions), device event and
profile tables, service logs, a keyed metrics store, text feeds, labelled points
and page links into usage metrics, keyed-table updates, statistics, models and
ranks. Every job is a DataFrame plan; streams reuse the batch plans.
"""

__version__ = "0.1.0"
