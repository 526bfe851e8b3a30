"""Risk and compliance: account velocity, fee and payment anomalies, and wallet graph analysis."""
