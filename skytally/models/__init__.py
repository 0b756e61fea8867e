"""Models trained and scored on Spark for imputing missing feed values and forecasting."""
