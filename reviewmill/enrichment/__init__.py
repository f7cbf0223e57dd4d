"""Text models that enrich reviews with a language, sentiment probabilities and embeddings."""
