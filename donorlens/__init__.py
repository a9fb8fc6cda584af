"""donorlens: campaign-finance analytics on Spark.

Loads the bulk files of individual contributions, committees and candidates, builds one
cleaned master table from them, and computes fundraising indicators, donor and regional
breakdowns, party comparisons, trends, anomaly flags and streaming updates, all as
DataFrame functions that Spark plans and runs.
"""

__version__ = "0.1.0"
