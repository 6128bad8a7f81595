"""Fitted models: demand, elasticity, segments, categories, recommendations and anomalies."""
