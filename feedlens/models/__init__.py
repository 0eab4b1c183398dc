"""Models trained on the logs: segments, lookalikes, click prediction, recommendations, topics."""
