"""Identify the fastest-growing small brands and backtest model predictions against them."""
