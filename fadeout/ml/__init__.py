"""Prepare the labelled table, and train, tune and evaluate churn classifiers."""
