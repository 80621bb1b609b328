"""Customer-retention analytics on Spark.

Raw season-pass deliveries become typed silver tables and one behaviour row
per customer; the feature table is audited, a recall-weighted churn model is
trained and registered, and every customer is scored.
"""
