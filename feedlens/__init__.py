"""Interest profiles and log analytics for a news and video feed, on Apache Spark."""
