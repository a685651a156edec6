"""Fraud detection over the stored transactions: rules, features, device graphs and models."""
