"""Retail invoice analytics and customer scoring on Spark."""
