"""Ingestion jobs that load raw data into the tables read by the models."""
