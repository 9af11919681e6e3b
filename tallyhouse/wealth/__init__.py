"""Consolidated reporting across each holder's bank accounts, pensions and other assets."""
