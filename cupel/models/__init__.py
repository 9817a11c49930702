"""Models for imputing missing values, forecasting and detecting anomalies that distort the summaries."""
