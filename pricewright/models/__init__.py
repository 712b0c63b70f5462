"""Training sets, their normal equations, fitted models and their storage."""
