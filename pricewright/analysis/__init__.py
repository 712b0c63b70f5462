"""Reports on input data, fitted models and prediction errors. Each takes and returns DataFrames."""
