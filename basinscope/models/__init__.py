"""Statistical and machine learning models of production: regression, similarity search, clustering and forecasting."""
