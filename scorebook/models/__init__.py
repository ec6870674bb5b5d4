"""Rating, forecasting and clustering models trained on the tables, using MLlib where suitable."""
