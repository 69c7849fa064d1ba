"""Models for prediction, forecasting, clustering and smoothing.

Every pass over the reports runs in Spark. Only a bounded number of parameters is collected to the driver.
"""
