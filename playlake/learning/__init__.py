"""Models trained on listening history: recommendations, scores, forecasts and embeddings."""
