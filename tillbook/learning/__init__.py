"""Spark ML models for invoice expiry, network cost, churn, forecasting and segmentation."""
