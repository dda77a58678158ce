"""Readmission scoring, retraining and ward analytics on Apache Spark."""
