"""Skew-tolerant DataFrame operators that are independent of the exchange rate domain."""
