"""Daily retail management briefings on Spark.

Reports over a grocery chain's ERP and till extracts (sales against target, stock
value, days of cover, reconciliation, order fulfilment, best sellers, receipts without
an order), the metric history and anomaly checks built on them, and the batch and
streaming ingestion that feeds them.
"""
