"""Feed readers, parsers, contracts and the warehouse table store."""
