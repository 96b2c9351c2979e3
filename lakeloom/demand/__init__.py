"""Demand forecasting: daily sales, feature views, model training and evaluation, and daily scoring."""
