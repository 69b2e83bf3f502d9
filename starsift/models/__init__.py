"""Statistical and machine learning models for cleaned reviews.

Spark aggregates the reviews into a summary whose size is independent of the row count (counts per
length, per day or per word), and the model is fitted to that summary.
"""
