"""Management reports on clients, growth, volume and blockchain networks."""
