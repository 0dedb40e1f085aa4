"""Ticker, list and market metrics computed from clean daily bars."""
