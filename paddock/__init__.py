"""paddock: a layered motor-racing data pipeline on stock Spark.

Raw CSV drops land in a landing folder, stream into append-only bronze tables,
are cleaned and keyed into silver tables by upsert, and are summed into gold
reports such as a season's driver standings. Everything runs as Spark
DataFrame, SQL and Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
