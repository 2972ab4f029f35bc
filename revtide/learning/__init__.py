"""Predictive models fitted to the revenue history.

Spark first aggregates the data into exact counts and sums whose number does not grow with the customer count, and
each model is fitted to those aggregates. Training takes one pass over the data and is deterministic.
"""
