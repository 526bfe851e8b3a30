"""Accounting jobs: reconciliations, balances, adjustments, FX effects and audit sampling."""
