"""Pensions: manually maintained workbooks, cleansed valuations and cashflows, performance, returns.

A *pot* is one holder's pension on one platform.
"""
