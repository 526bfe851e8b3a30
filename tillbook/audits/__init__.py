"""Data quality audits that check the models' source assumptions and quantify any violations."""
