"""Card-payment fraud analytics on Apache Spark: preparation, features, training, scoring, monitoring."""

__version__ = "0.1.0"
