"""Decision tree, logistic regression and ridge regression models."""
