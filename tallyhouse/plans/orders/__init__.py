"""Ingestion, validation and analysis of a pizza chain's order lines.

Unless a job states otherwise, duplicate rows and refunds are included and string matching is exact.
"""
