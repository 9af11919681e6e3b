"""Audits of account holders' object stores, based only on their object listings."""
