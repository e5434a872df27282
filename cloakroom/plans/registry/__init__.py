"""Jobs that load, query and repair the identity registry."""
