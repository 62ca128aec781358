"""Operators for preparing language-model training data on Spark.

Each module is one operator; ``queries`` applies them to whole tables.
"""
