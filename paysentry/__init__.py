"""paysentry: anomaly detection and reporting for cross-border payments on Spark.

The package reads a payment topic (live through Structured Streaming, or as a
landed table), parses each JSON payment, keeps a sliding context of the latest
arrivals, standardizes two features, scores each micro-batch with an isolation
forest that is fitted and applied on executors, and reports on the scored audit
table (volume, flag rate, alarms, confusion matrix, latest alerts).

Layout:
    functions/  column expressions (payload parsing, time parsing, formatting)
    sources/    tables, Kafka and JDBC connectors
    operators/  DataFrame-to-DataFrame building blocks (contexts, features,
                isolation forest, reports)
    plans/      complete jobs of (spark, base_dir) -> DataFrame
    streaming/  streaming jobs (scoring stream, running KPIs, alert feed)
"""

__version__ = "0.1.0"
